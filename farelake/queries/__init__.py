"""All jobs and analyses, exposed as functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Queries that write output use a new scratch directory and return the data read back from it. A ``NAME_SQL``
constant holds the DuckDB SQL equivalent of the query ``name``, used to verify its result independently.
"""
