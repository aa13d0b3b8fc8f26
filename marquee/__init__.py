"""marquee: rating analytics and recommendations on Spark.

Loads movie catalogs and ratings from bulk files and message streams,
lands them as day-partitioned Parquet, keeps per-movie statistics and
per-user histories as snapshot tables, rolls rating events up by minute
with mergeable distinct-count sketches, answers top-N popularity queries
over time intervals, and refreshes every user's recommendations from one
ALS model.  Everything is expressed with DataFrames, Spark SQL functions,
Structured Streaming and Spark ML.
"""

__version__ = "0.1.0"
