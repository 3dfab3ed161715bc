"""End-to-end jobs: each reads topic tables from a folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables (``<base>/<table>.parquet``), plus job parameters with
defaults. Jobs that publish also have a ``run_*`` form that writes to a sink.
"""
