"""Jobs bound to a folder of tables: ``name(spark, folder) -> DataFrame``.

Each module also holds the jobs' output steps (text files, quarantines,
versioned upserts) and, beside each query, DuckDB reference SQL used by the
tests.
"""
