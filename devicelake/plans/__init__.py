"""End-to-end jobs: read sources, apply operators, write sinks.

Every job has a read-only form taking ``(spark, base_dir)`` — the folder
holding the named Parquet tables — that returns the job's result as a
DataFrame, plus, where the job stores something, a function that writes it.
"""
