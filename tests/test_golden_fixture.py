"""Popularity on the two-day fixture of made-up ratings: interval edges, rollup merges, distinct counts."""

from pyspark.sql import functions as F

from marquee.functions import epoch_seconds_ts, floor_minute
from marquee.operators import rollup as R

# seq, user, movie, rating, epoch seconds (made-up rows)
RATINGS = [
    (1, "1", "10", 4.0, "1204455600"), (2, "1", "10", 3.0, "1204455659"), (3, "2", "10", 4.5, "1204455660"),
    (4, "2", "20", 2.0, "1204455599"), (5, "2", "40", 5.0, "1300000000"), (6, "3", "10", 1.0, "1488454199"),
    (7, "1", "20", 5.0, "1488454200"), (8, "10000", "40", 3.5, "1400000000"),
    (9, "9999", "99", 0.5, "1400000000.25"), (10, "3", "20", 2.5, "1400000000"),
]


def _events(spark):
    df = spark.createDataFrame(RATINGS, "seq bigint, user_id string, movie_id string, rating double, rated_at string")
    return (df.withColumn("ts", epoch_seconds_ts("rated_at")).withColumn("minute", floor_minute("ts"))
            .withColumn("title", F.col("movie_id")))


def test_top_movies_interval_edges(spark):
    got = [tuple(r) for r in R.top_movies(R.event_rows(_events(spark))).collect()]
    assert got == [("10", 4), ("40", 2), ("20", 1), ("99", 1)]


def test_rollup_merges_one_minute(spark):
    rollup = R.minute_rollup(_events(spark))
    assert rollup.count() == 9
    merged = rollup.where("user_id = '1' AND movie_id = '10'").first()
    assert (merged.views, merged.rating_min, merged.rating_max, merged.rating_sum) == (2, 3.0, 4.0, 7.0)
    users = R.merge_rollup(rollup).select(R.estimate("users_hll"), R.estimate("movies_hll")).first()
    assert tuple(users) == (5, 4)
