"""ratewise: Spark-native analytics for movie ratings and labelled hotel reviews.

The package is organised in layers:

* ``functions``  – column expressions (text cleaning, age bands, UTC calendar, report formatting)
* ``sources``    – typed table loading, feed-line parsers and dimension builders
* ``operators``  – reusable relational building blocks (stats, top-k, TF-IDF, similarity)
* ``plans``      – the analyses, each a pure ``DataFrame -> DataFrame`` function
* ``streaming``  – Structured Streaming versions of the running aggregates
* ``sinks``      – delimited text and report writers
* ``jobs``       – ``(spark, data_dir)`` entry points that load the tables and run a plan
"""

__version__ = "0.1.0"
