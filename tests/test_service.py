"""The connected service over several days, and its stored rollup, from the command line."""

import datetime
import os

from pyspark.sql import functions as F

from marquee import cli
from marquee.operators import rollup as R
from marquee.operators.events import timed_events
from marquee.schemas import CATALOG
from marquee.sources.tables import read_table

UTC = datetime.timezone.utc


def made_up_days(folder):
    """Messages of three days in a folder of their own: (day, user, movie, rating, time)."""
    ratings = [(1, "1", "10", "4.0"), (1, "2", "10", "3.0"), (1, "2", "20", "5.0"), (2, "1", "20", "2.5"), (2, "x", "20", "1.0"), (4, "3", "10", "4.5"), (4, "1", "30", "bad")]
    return [(0, i, datetime.datetime(2025, 1, day, 12, tzinfo=UTC), f"{user},{movie},{rating},{i}") for i, (day, user, movie, rating) in enumerate(ratings)]


def test_rollup_from_the_command_line(spark, sf0001, tmp_dir):
    paths = ["--input", sf0001, "--out", tmp_dir]
    for mode in (["rollup", "--once"], ["compact"], ["compact"], ["top", "--interval", "2024-10-01T00:00:00/2025-01-01T00:00:00"]):
        assert cli.main([*mode, *paths]) == 0
    events = timed_events(read_table(spark, sf0001, "event_msgs"))
    got = [tuple(r) for r in spark.read.parquet(os.path.join(tmp_dir, "top_movies")).orderBy(F.desc("views"), "movie_id").collect()]
    assert got == [tuple(r) for r in R.top_movies(R.event_rows(events), ["2024-10-01T00:00:00/2025-01-01T00:00:00"]).collect()]
    assert spark.read.parquet(os.path.join(tmp_dir, "charts")).agg(F.sum("views")).first()[0] == events.where("movie_id is not null").count()
