"""Column-expression helpers. Everything here returns a ``Column`` and stays
inside Spark's generated code; nothing calls back into Python per row."""
