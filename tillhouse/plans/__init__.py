"""Self-contained plans that expose every job and report as a function of ``(spark, raw_dir)``.

``raw_dir`` is a directory of ``raw_<feed>.parquet`` tables and is the only required input. Each plan
computes its own dependencies and writes any tables to a temporary lake. Plans are intended for
notebooks and ad hoc analysis; scheduled workloads should use ``tillhouse.jobs`` with a persistent lake.
"""
