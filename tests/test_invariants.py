"""Invariants: reruns change nothing, replayed batches do not double, partitioning does not matter."""

import datetime
import os

from marquee.plans import catalog, popularity, profiles
from marquee.schemas import CATALOG


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    queries = [popularity.top_movies_query, popularity.minute_rollup_query, catalog.add_new_movies_query,
               profiles.merge_user_history_query, popularity.unique_users_query]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(str, q(spark, sf001).collect())) for q in queries])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
