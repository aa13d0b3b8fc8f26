"""Rollup laws: views add up, partial rollups merge to the same result, sketches stay in bound."""

import datetime

from pyspark.sql import functions as F

from marquee.operators import rollup as R
from marquee.operators.events import timed_events

T0 = datetime.datetime(2024, 10, 1)


def _events(spark, n=3000):
    rows = []
    for i in range(n):
        movie = "11" if i % 3 == 0 else str(100 + i % 97)
        user = str(i % 251)
        rating = "4.5" if i % 7 else '"4.5"'
        t = 1727740800 + (i * 37) % 7200
        value = '{"idMovie":"%s","idUser":"%s","valoration":%s,"timeValoration":"%d","titleMovie":"T%s"}' % (
            movie, user, rating, t, i % 2)
        rows.append((i % 3, i, T0, value))
    rows.append((9, 1, T0, '{"idMovie":"11","idUser":"1","valoration":4'))
    rows.append((9, 2, T0, '{"idUser":"1","timeValoration":"1727740800"}'))
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, arrived_at timestamp, value string")


def test_views_sum_to_events(spark):
    ev = timed_events(_events(spark))
    rollup = R.minute_rollup(ev)
    assert rollup.agg(F.sum("views")).first()[0] == ev.count() == 3001
    assert rollup.where(F.col("movie_id").isNull()).count() == 1


def test_partials_merge_to_the_whole(spark):
    ev = timed_events(_events(spark))
    whole = R.merge_rollup(R.minute_rollup(ev), "minute", *R.ROLLUP_DIMENSIONS)
    parts = [R.minute_rollup(ev.where(F.col("msg_partition") == p)) for p in (0, 1, 2, 9)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    merged = R.merge_rollup(union, "minute", *R.ROLLUP_DIMENSIONS)
    cols = ["minute", *R.ROLLUP_DIMENSIONS, "views", "rating_min", "rating_max", "rating_sum", "rating_count"]
    assert merged.select(*cols).exceptAll(whole.select(*cols)).count() == 0
    assert whole.select(*cols).exceptAll(merged.select(*cols)).count() == 0
    a = R.distinct_per_day(union, "user_id", "users_hll", "users").first()
    assert a.exact_users == 251 and abs(a.users - 251) <= 0.1 * 251


def test_top_n_ties_and_interval(spark):
    rows = spark.createDataFrame([
        (datetime.datetime(2008, 3, 2, 11, 0), "b", 1), (datetime.datetime(2008, 3, 2, 11, 0), "a", 1),
        (datetime.datetime(2008, 3, 2, 10, 59), "c", 5), (datetime.datetime(2017, 3, 2, 11, 30), "c", 5),
        (datetime.datetime(2017, 3, 2, 11, 29), "c", 1)], "minute timestamp, movie_id string, views bigint")
    assert [tuple(r) for r in R.top_movies(rows, n=2).collect()] == [("a", 1), ("b", 1)]
    assert [tuple(r) for r in R.top_movies(rows, n=3).collect()] == [("a", 1), ("b", 1), ("c", 1)]


def test_hourly_series_equals_merged_rollup(spark):
    ev = timed_events(_events(spark))
    direct = R.hourly_series(ev)
    merged = R.views_timeseries(R.minute_rollup(ev))
    assert direct.exceptAll(merged).count() == 0 and merged.exceptAll(direct).count() == 0
