"""roadcast: weekday-hour analytics of road-weather readings and traffic incidents on Spark.

The library is a set of DataFrame -> DataFrame functions (``plans``), the column
expressions and operators they are built from (``functions``, ``operators``),
readers for the raw feeds (``sources``), streaming jobs (``streaming``) and
ready-to-run jobs taking ``(spark, tables_dir)`` (``jobs``).
"""

__version__ = "0.1.0"
