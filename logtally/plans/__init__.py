"""Named jobs over a folder of tables (one ``<name>.parquet`` per table).

Every job is a function ``(spark, tables_dir, ...)`` returning a DataFrame; jobs
that write tables also take an output folder, by default a fresh folder under the
session's shared checkpoint root.
"""
