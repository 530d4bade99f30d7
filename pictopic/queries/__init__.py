"""Every job exposed as a function of ``(spark, data_dir)`` over a folder of Parquet tables.

The input folder is read-only. A job that writes gets a fresh workspace, and the function returns
what the job wrote there. Where the result of ``name`` can be expressed in SQL, the constant ``NAME_SQL``
next to it holds the equivalent DuckDB query, and the test suite compares the two results.

For a streaming job, the input table is replayed as a stream. With ``min_batches`` the input is split
into at least that many batches, even if it fits in one, and the job is restarted between them.
"""
