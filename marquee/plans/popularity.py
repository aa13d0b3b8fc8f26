"""Popularity queries over the event topic and its minute rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import epoch_seconds_ts, floor_hour, floor_minute, in_intervals
from marquee.operators import rollup as R
from marquee.operators.events import decode_events, timed_events
from marquee.operators.parsing import parse_rating_lines, valid_ratings
from marquee.sources.tables import read_table

ROLLUP_COLUMNS = ["minute", "movie_id", "title", "user_id", "views", "rating_min", "rating_max", "rating_sum"]


def event_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The minute rollup, with sketches, of every timed event of the event topic."""
    return R.minute_rollup(timed_events(read_table(spark, base_dir, "event_msgs")))


def event_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed events of the event topic as one-event rollup rows (no sketches)."""
    return R.event_rows(timed_events(read_table(spark, base_dir, "event_msgs")))


def stored_top_movies(spark: SparkSession, rollup_root: str, compacted_root: str = None,
                      intervals=R.DEFAULT_INTERVALS, n: int = R.DEFAULT_TOP_N) -> DataFrame:
    """The top-N query over the rollup the streaming job keeps, pruned to the intervals' days."""
    from marquee.streaming.jobs import read_rollup

    partials = read_rollup(spark, rollup_root, compacted_root)
    return R.top_movies(partials, intervals, n)


def decode_events_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event messages that are JSON objects, decoded into typed columns."""
    return decode_events(read_table(spark, base_dir, "event_msgs"), strict_strings=True).select(
        "msg_partition", "msg_offset", "movie_id", "user_id", "rating", "rated_at", "title", "ts")


def minute_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The minute rollup's rows without their sketch bytes."""
    return event_rollup(spark, base_dir).select(*ROLLUP_COLUMNS)


def rollup_merge_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The minute rollup merged to (UTC hour, movie_id)."""
    return R.hourly_by_movie(event_rollup(spark, base_dir))


def views_by_movie_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total views per movie over all time, summed from the rollup."""
    return R.views_by(event_rows(spark, base_dir), "movie_id")


def top_movies_query(spark: SparkSession, base_dir: str, intervals=R.DEFAULT_INTERVALS,
                     n: int = R.DEFAULT_TOP_N) -> DataFrame:
    """The n movies with the most events inside the intervals (views desc, id asc)."""
    return R.top_movies(event_rows(spark, base_dir), intervals, n)


def top_users_query(spark: SparkSession, base_dir: str, intervals=R.DEFAULT_INTERVALS,
                    n: int = R.DEFAULT_TOP_N) -> DataFrame:
    """The n users with the most events inside the intervals."""
    return R.top_users(event_rows(spark, base_dir), intervals, n)


def unique_users_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate and exact distinct users per UTC day, from the rollup's sketches."""
    return R.distinct_per_day(event_rollup(spark, base_dir), "user_id", "users_hll", "users")


def unique_movies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate and exact distinct movies per UTC day, from the rollup's sketches."""
    return R.distinct_per_day(event_rollup(spark, base_dir), "movie_id", "movies_hll", "movies")


def views_timeseries_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly events, rating sum and approximate distinct users and movies."""
    return R.hourly_series(timed_events(read_table(spark, base_dir, "event_msgs")))


def movie_interval_stats_query(spark: SparkSession, base_dir: str, intervals=R.DEFAULT_INTERVALS) -> DataFrame:
    """Per-movie views, rating range and mean, and distinct raters inside the intervals."""
    return R.movie_interval_stats(event_rollup(spark, base_dir), intervals)


def titles_per_movie_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies seen under more than one title in the event topic, views per title."""
    return R.titles_per_movie(event_rows(spark, base_dir))


def filter_intervals_query(spark: SparkSession, base_dir: str, intervals=R.DEFAULT_INTERVALS) -> DataFrame:
    """Timed events whose minute lies in any of the intervals."""
    ev = timed_events(read_table(spark, base_dir, "event_msgs"))
    return ev.where(in_intervals(F.col("minute"), intervals)).select(
        "msg_partition", "msg_offset", "minute", "movie_id", "user_id")


def event_time_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bulk rating's time read as epoch seconds, with its UTC minute and hour."""
    r = read_table(spark, base_dir, "rating_csv").select("seq", epoch_seconds_ts("rated_at").alias("ts"))
    return r.select("seq", "ts", floor_minute("ts").alias("minute"), floor_hour("ts").alias("hour"))


def ratings_as_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted ratings of the bulk files and the rating topic, timed by their minute.

    Titles never change a count, so the rollup is built without them.
    """
    csv = valid_ratings(read_table(spark, base_dir, "rating_csv")).select("user_id", "movie_id", "rating", "rated_at")
    lines = parse_rating_lines(read_table(spark, base_dir, "rating_lines")).select(
        "user_id", "movie_id", "rating", "rated_at")
    return (csv.unionByName(lines)
            .withColumn("ts", epoch_seconds_ts("rated_at"))
            .where(F.col("ts").isNotNull())
            .withColumn("minute", floor_minute("ts"))
            .withColumn("title", F.lit(None).cast("string")))



def top_movies_from_ratings_query(spark: SparkSession, base_dir: str, intervals=R.DEFAULT_INTERVALS,
                                  n: int = R.DEFAULT_TOP_N) -> DataFrame:
    """The flagship top-N fed from raw bulk and streamed ratings."""
    return R.top_movies(R.event_rows(ratings_as_events(spark, base_dir)), intervals, n)


def rating_distribution_query(spark: SparkSession, base_dir: str, intervals=R.DEFAULT_INTERVALS) -> DataFrame:
    """Per movie and numeric rating: the number of timed events inside the intervals."""
    return R.rating_distribution(timed_events(read_table(spark, base_dir, "event_msgs")), intervals)


def genre_trends_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly views, distinct users, mean rating and share of events of each genre."""
    return R.genre_trends(timed_events(read_table(spark, base_dir, "event_msgs"), strict_strings=True), read_table(spark, base_dir, "catalog_state"))
