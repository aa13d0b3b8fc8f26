"""Parsing landed rows and messages into ratings and catalog records.

Nothing here throws on bad input: each parser keeps the rows that can
become records, and the matching `*_rejects` operator gives every other
row once, with the first reason that applies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import field, finite_number, is_blank, parse_genres, plain_int, split_plain
from marquee.schemas import CATALOG_TEXT_COLUMNS, MOVIE_MIN_FIELDS, MOVIE_POSITIONS

# Field separators of the two message topics.
RATING_SEPARATOR = ","
MOVIE_SEPARATOR = ";"


def rating_reject_reason(user_id, movie_id, rating, rated_at, n_fields=None, rating_value=None) -> Column:
    """The first reason a rating cannot be used, or null when it is accepted.

    `rating_value`, when given, is the already typed rating (see
    `finite_number`), so the text is not parsed twice.
    """
    value = finite_number(rating) if rating_value is None else rating_value
    reason = (
        F.when(is_blank(user_id), F.lit("no_user"))
        .when(is_blank(movie_id), F.lit("no_movie"))
        .when(is_blank(rated_at), F.lit("no_time"))
        .when(value.isNull(), F.lit("bad_rating"))
    )
    if n_fields is not None:
        reason = F.when(n_fields < 4, F.lit("too_short")).otherwise(reason)
    return reason


def split_rating_lines(messages: DataFrame) -> DataFrame:
    """Split rating messages on ',' with no quoting; fields past the fourth are ignored."""
    parts = split_plain("value", RATING_SEPARATOR)
    return (
        messages
        .withColumn("_parts", parts)
        .withColumn("_n", F.coalesce(F.size("_parts"), F.lit(0)))
        .withColumn("user_id", field(F.col("_parts"), 0))
        .withColumn("movie_id", field(F.col("_parts"), 1))
        .withColumn("rating_text", field(F.col("_parts"), 2))
        .withColumn("rated_at", field(F.col("_parts"), 3))
        .withColumn("rating", finite_number("rating_text"))
        .withColumn("reason", rating_reject_reason(
            F.col("user_id"), F.col("movie_id"), F.col("rating_text"), F.col("rated_at"), F.col("_n"),
            rating_value=F.col("rating")))
        .drop("_parts", "_n")
    )


def parse_rating_lines(messages: DataFrame) -> DataFrame:
    """Accepted rating messages as (user_id, movie_id, rating, rated_at) plus message columns.

    user, movie and time keep their exact text; rating is the trimmed
    field as a double.  Every column other than `value` is carried along.
    """
    keep = [c for c in messages.columns if c != "value"]
    return (
        split_rating_lines(messages)
        .where(F.col("reason").isNull())
        .select(*keep, "user_id", "movie_id", "rating", "rated_at")
    )


def valid_ratings(rows: DataFrame) -> DataFrame:
    """Landed rating rows (text user_id, movie_id, rating, rated_at) that are usable.

    The text rating column is replaced by its double value.
    """
    typed = rows.withColumn("_rating", finite_number("rating"))
    reason = rating_reject_reason(F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("rated_at"),
                                  rating_value=F.col("_rating"))
    cols = [F.col("_rating").alias("rating") if c == "rating" else F.col(c) for c in rows.columns]
    return typed.where(reason.isNull()).select(*cols)


def csv_rating_rejects(csv_rows: DataFrame, keep=()) -> DataFrame:
    """Bulk rating rows that cannot become ratings: source 'csv', ref (seq),
    raw (the four fields joined by ',', null as empty), reason, plus `keep` columns."""
    reason = rating_reject_reason(F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("rated_at"))
    return csv_rows.select(
        F.lit("csv").alias("source"),
        F.col("seq").cast("string").alias("ref"),
        F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in ("user_id", "movie_id", "rating", "rated_at")]).alias("raw"),
        reason.alias("reason"),
        *keep,
    ).where(F.col("reason").isNotNull())


def stream_rating_rejects(messages: DataFrame, keep=()) -> DataFrame:
    """Rating messages that cannot become ratings: source 'stream', ref
    (partition:offset), raw (the message), reason, plus `keep` columns."""
    return split_rating_lines(messages).select(
        F.lit("stream").alias("source"),
        F.concat_ws(":", F.col("msg_partition").cast("string"), F.col("msg_offset").cast("string")).alias("ref"),
        F.col("value").alias("raw"),
        "reason",
        *keep,
    ).where(F.col("reason").isNotNull())


def rating_rejects(csv_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Quarantine: every rating row or message that cannot become a rating.

    Columns: source ('csv' or 'stream'), ref (seq, or partition:offset),
    raw (the message, or the four csv fields joined by ','), reason.
    """
    return csv_rating_rejects(csv_rows).unionByName(stream_rating_rejects(messages))


def split_movie_lines(messages: DataFrame) -> DataFrame:
    """Split movie messages on ';' with no quoting and pick the catalog fields."""
    parts = split_plain("value", MOVIE_SEPARATOR)
    df = messages.withColumn("_parts", parts).withColumn("n_fields", F.coalesce(F.size("_parts"), F.lit(0)))
    for name, pos in MOVIE_POSITIONS.items():
        df = df.withColumn(name, field(F.col("_parts"), pos))
    return df.drop("_parts")


def _zero_stats(df: DataFrame) -> DataFrame:
    return (df.withColumn("rating_count", F.lit(0).cast("bigint"))
              .withColumn("rating_sum", F.lit(0.0))
              .withColumn("rating_avg", F.lit(0.0)))


def parse_movie_lines(messages: DataFrame) -> DataFrame:
    """Movie messages with at least 21 fields as catalog records with zero statistics."""
    keep = [c for c in messages.columns if c not in ("value",)]
    df = split_movie_lines(messages).where(F.col("n_fields") >= MOVIE_MIN_FIELDS)
    df = _zero_stats(df).withColumn("genres", parse_genres("genres_text"))
    return df.select(*keep, *CATALOG_TEXT_COLUMNS, "rating_count", "rating_sum", "rating_avg", "genres")


def project_movies(film_rows: DataFrame) -> DataFrame:
    """Landed movie file rows as catalog records with zero statistics and parsed genres."""
    df = _zero_stats(film_rows.withColumnRenamed("genres", "genres_text"))
    df = df.withColumn("genres", parse_genres("genres_text"))
    extra = [c for c in ("seq", "ingest_date", "load_id") if c in film_rows.columns]
    return df.select(*extra, *CATALOG_TEXT_COLUMNS, "rating_count", "rating_sum", "rating_avg", "genres")


def movie_rejects(film_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Quarantine: movie rows and messages that cannot become catalog entries.

    A message with fewer than 21 fields is 'too_short'; otherwise a null or
    empty movie_id is 'no_id'.  Nothing else rejects a movie.
    """
    csv = film_rows.select(
        F.lit("csv").alias("source"),
        F.col("seq").cast("string").alias("ref"),
        F.when(is_blank("movie_id"), F.lit("no_id")).alias("reason"),
    )
    stream = split_movie_lines(messages).select(
        F.lit("stream").alias("source"),
        F.concat_ws(":", F.col("msg_partition").cast("string"), F.col("msg_offset").cast("string")).alias("ref"),
        F.when(F.col("n_fields") < MOVIE_MIN_FIELDS, F.lit("too_short"))
         .when(is_blank("movie_id"), F.lit("no_id")).alias("reason"),
    )
    return csv.unionByName(stream).where(F.col("reason").isNotNull())


def type_ratings(rows: DataFrame) -> DataFrame:
    """Ratings typed for the factor model: integer user and item, double rating.

    Rows whose ids are not plain 32-bit integers, or whose rating is not a
    finite number, are dropped.  '007' and '7' become the same item.
    """
    keep = [c for c in rows.columns if c not in ("user_id", "movie_id", "rating", "rated_at", "load_id")]
    return (
        rows.select(*keep,
                    plain_int("user_id").alias("user"),
                    plain_int("movie_id").alias("item"),
                    finite_number("rating").alias("rating"))
        .where(F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull())
    )


def cap_users(typed: DataFrame, cap: int = 10000) -> DataFrame:
    """Typed ratings whose user id is strictly below the cap."""
    return typed.where(F.col("user") < F.lit(cap))
