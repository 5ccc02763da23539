"""millrace: batch analytics over raw text, delimited, fixed-width and binary files on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions; ``millrace.plans`` binds them to the tables of a data
folder and ``millrace.streaming`` keeps results current as files arrive.
"""

__version__ = "0.1.0"
