"""Random Fourier features: a linear model on them draws the curved boundaries of a radial kernel."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.models import FEATURES


def fourier_features(df: DataFrame, size: int = 512, reach: float = 1.0, seed: int = 7) -> DataFrame:
    """Replace the ``features`` vector by ``size`` cosines whose inner products approach a radial kernel.

    Inputs are damped (``sign(x) * ln(1 + |x|)``) and standardised over all rows first. Rows whose mean
    squared difference per input is above ``reach`` count as far apart. The same inputs and seed give
    the same features on any cluster.
    """
    damped = df.withColumn(FEATURES, array_to_vector(F.transform(vector_to_array(FEATURES), lambda x: F.signum(x) * F.log1p(F.abs(x)))))
    scaled = StandardScaler(inputCol=FEATURES, outputCol="_scaled", withMean=True).fit(damped).transform(damped)

    @F.arrow_udf("array<double>")
    def waves(rows: pa.Array) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.list_(pa.float64()))
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        rng = np.random.Generator(np.random.PCG64([x.shape[1], size, seed]))
        directions = rng.standard_normal((x.shape[1], size)) / math.sqrt(reach * x.shape[1])
        flat = math.sqrt(2 / size) * np.cos(x @ directions + rng.uniform(0, 2 * math.pi, size))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size), pa.array(flat.ravel()))

    return scaled.withColumn(FEATURES, array_to_vector(waves(vector_to_array("_scaled")))).drop("_scaled")
