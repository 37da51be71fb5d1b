"""Ready-made jobs over named tables: each takes ``(spark, folder)`` and returns a DataFrame."""
