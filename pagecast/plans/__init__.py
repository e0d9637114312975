"""Ready-to-run jobs: each reads a folder of the feed's Parquet tables and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the defaults the packaged
reports use. Jobs that store a view or a quarantine write it under a fresh folder of the
session's ``spark.checkpoint.dir`` and return the stored table.
"""
