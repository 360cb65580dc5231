"""End-to-end jobs, each a function of (spark, table folder)."""
