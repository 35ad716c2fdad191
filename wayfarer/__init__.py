"""wayfarer: point-of-interest visit analytics on Apache Spark.

The package loads per-city tables of places (POIs), photo visits and routes,
cleans them, and answers questions about them as lazy Spark DataFrames:

- ``sources``    reading raw tables, CSV and ZIP files, landed visit files, stores
- ``functions``  column expressions (name decoding, Unix time, haversine, colours)
- ``operators``  reusable table operators (top-k, skew-safe sessions, grid joins,
                 density peaks, exact quantiles, dimension joins)
- ``plans``      the analyses, each a function from DataFrames to a DataFrame
- ``streaming``  continuous versions of the photo and landing-file jobs
- ``jobs``       entry points of the form ``job(spark, source_dir)`` that read the
                 raw tables from a folder and run one analysis end to end
"""

__version__ = "0.1.0"
