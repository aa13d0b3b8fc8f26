"""Each user's current rating of each movie, kept in a store that takes ratings in any order.

The store holds one folder per batch, with one row for each user, movie and time of rating.  Batches are
reduced again when they are read, and only the latest row counts, so neither how ratings are split into
batches nor their order matters, and a batch that is added twice changes nothing.  Adding a batch costs as much as
the batch, however large the store is.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.times import EPOCH_SECONDS_PATTERN
from marquee.operators.parsing import parse_rating_lines, valid_ratings

SECOND_DIGITS = 11
SCHEMA = ("user_id string, movie_id string, time string, "
          "latest struct<streamed: boolean, place: bigint, offset: bigint, rating: double, rated_at: string>")


def _time_key(text: Column) -> Column:
    """Text that sorts as the decimal number does and is equal for equal numbers, of any length.

    Null for anything but non-negative epoch seconds below 10^11.
    """
    whole = F.ltrim(F.substring_index(text, ".", 1), F.lit("0"))
    fraction = F.when(text.contains("."), F.rtrim(F.substring_index(text, ".", -1), F.lit("0"))).otherwise("")
    usable = text.rlike(EPOCH_SECONDS_PATTERN) & (F.length(whole) <= SECOND_DIGITS)
    return F.when(usable, F.concat(F.lpad(whole, SECOND_DIGITS, "0"), F.lit("."), fraction))


def _timed(ratings: DataFrame, streamed: bool, place: str, offset: Column) -> DataFrame:
    latest = F.struct(F.lit(streamed).alias("streamed"), F.col(place).cast("bigint").alias("place"), offset.cast("bigint").alias("offset"), "rating", "rated_at")
    return ratings.select("user_id", "movie_id", _time_key(F.col("rated_at")).alias("time"), latest.alias("latest")).where(F.col("time").isNotNull())


def file_ratings(rows: DataFrame) -> DataFrame:
    """Usable ratings of the bulk files, ready for `add_ratings`; the higher seq is the later one."""
    return _timed(valid_ratings(rows), False, "seq", F.lit(0))


def message_ratings(messages: DataFrame) -> DataFrame:
    """Usable rating messages, ready for `add_ratings`; at equal times they win over the files."""
    return _timed(parse_rating_lines(messages), True, "msg_partition", F.col("msg_offset"))


def _by_time(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id", "movie_id", "time").agg(F.max("latest").alias("latest"))


def add_ratings(ratings: DataFrame, store: str, batch: str) -> None:
    """Write a batch to the store; a batch of the same name, left by an earlier try, is replaced."""
    _by_time(ratings).write.mode("overwrite").parquet(posixpath.join(store, f"batch={batch}"))


def merge_batches(spark: SparkSession, store: str, new_store: str) -> None:
    """Write all of a store's batches as the single first batch of a new store, which is then quicker to read."""
    add_ratings(_stored(spark, store), new_store, "merged")


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(posixpath.join(store, "batch=*"))


def current_ratings(spark: SparkSession, store: str) -> DataFrame:
    """(user_id, movie_id, rating, rated_at, times): the latest rating, and at how many different times there was one."""
    last = F.max(F.struct("time", "latest"))["latest"]
    return (_by_time(_stored(spark, store)).groupBy("user_id", "movie_id").agg(last.alias("last"), F.count(F.lit(1)).alias("times"))
            .select("user_id", "movie_id", "last.rating", "last.rated_at", "times"))


def movie_means(current: DataFrame) -> DataFrame:
    """(movie_id, rating_count, rating_avg) over the current ratings, each user counted once."""
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("rating_avg"))
