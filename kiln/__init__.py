"""kiln: feature engineering and predictive modelling as Spark DataFrame jobs.

The library turns relational tables, app event logs, pointer trajectories and
free text into one feature row per entity, then validates, trains, blends and
scores models on those rows. Every operator is a DataFrame -> DataFrame
function built from Spark SQL expressions, windows, joins and grouped
aggregates, so Catalyst plans and distributes the work.

Subpackages:

* ``sources``   - declared-schema readers, ingest jobs with quarantine, stores.
* ``functions`` - column-expression helpers (safe maths, moments, calendar, text).
* ``operators`` - reusable operators: ordered sequences, roll-ups, encoders,
  trajectory statistics, text vectors, metrics, validation and models.
* ``plans``     - the end-to-end jobs for each data family (travel, credit,
  tracks, listings, modelling), each a function of ``(spark, table_dir)``.
* ``streaming`` - incremental ingest of arriving event files.
"""

__version__ = "0.1.0"
