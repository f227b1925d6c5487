"""Ready-to-run jobs. Each takes ``(spark, tables_dir)``, reads the project's tables
from ``tables_dir`` and returns its result as a DataFrame.

Where a job's result can be stated exactly in SQL, the module carries that SQL
(for DuckDB, over views named after the tables) as a constant beside the job;
the test suite compares the two.
"""
