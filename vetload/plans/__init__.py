"""Batch jobs, grouped by domain. Each takes ``(spark, source, **options)`` and returns a DataFrame."""
