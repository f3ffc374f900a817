"""Data lake jobs and reports, organised by layer and subject area.

Every module has the same structure. Transformations take and return DataFrames. Jobs take
DataFrames and a target `Table`, write to it, and return metrics. Queries take `(spark, data_dir)`,
run a transformation or job on the Parquet tables in that directory and return a DataFrame; any
writes go to a sandbox lake.
"""
