"""Profile queries: histories, lookups and stored recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import current_ratings as C
from marquee.operators import profiles as U
from marquee.operators.overlap import similar_movies
from marquee.operators.parsing import parse_rating_lines, valid_ratings
from marquee.operators.retention import user_retention
from marquee.session import new_work_dir
from marquee.sources.tables import read_table


def daily_user_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ingest day and user: the day's valid (movie, rating) pairs by arrival order."""
    return U.daily_user_history(valid_ratings(read_table(spark, base_dir, "rating_csv")))


def merge_user_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles after appending every accepted rating message, by partition and offset."""
    pairs = U.pairs_by_user(parse_rating_lines(read_table(spark, base_dir, "rating_lines")),
                            ["msg_partition", "msg_offset"])
    return U.merge_user_history(read_table(spark, base_dir, "profile_state"), pairs)


def explode_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stored history entry, with integer ids where they are plain integers."""
    return U.explode_history(read_table(spark, base_dir, "profile_state"))


def history_tokens_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each profile's history as movie:rating tokens."""
    return U.history_tokens(read_table(spark, base_dir, "profile_state"))


def lookup_user_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored profile facts for every user id the bulk ratings mention."""
    ids = read_table(spark, base_dir, "rating_csv").where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return U.lookup_users(read_table(spark, base_dir, "profile_state"), ids)


def hydrate_recommendations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored recommendation list with ids replaced by current catalog records."""
    ranked = U.stored_ranking(read_table(spark, base_dir, "profile_state"))
    return U.hydrate_recommendations(ranked, read_table(spark, base_dir, "catalog_state"))


def attach_recommendations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile with its recommendations replaced by the hydrated stored list, or []."""
    profiles = read_table(spark, base_dir, "profile_state")
    lists = U.hydrate_recommendations(U.stored_ranking(profiles), read_table(spark, base_dir, "catalog_state"))
    return U.attach_recommendations(profiles, lists)


def scan_profiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored profile with history and last recommendations."""
    return read_table(spark, base_dir, "profile_state").select("user_id", "history", "recommendations")


def similar_movies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's 20 most similar movies by common raters in the stored histories."""
    return similar_movies(read_table(spark, base_dir, "profile_state"))


def user_retention_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cohorts by first rating, with the share of each that still rates in later months."""
    columns = ["user_id", "rated_at"]
    files = valid_ratings(read_table(spark, base_dir, "rating_csv")).select(*columns)
    return user_retention(files.unionByName(parse_rating_lines(read_table(spark, base_dir, "rating_lines")).select(*columns)))


def current_ratings_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current rating of each movie, from a store that takes the files first and the messages next.

    Each movie's count and mean over these ratings are written beside the store.
    """
    store = new_work_dir(spark, "current-ratings")
    C.add_ratings(C.file_ratings(read_table(spark, base_dir, "rating_csv")), store, "files")
    C.add_ratings(C.message_ratings(read_table(spark, base_dir, "rating_lines")), store, "messages")
    current = C.current_ratings(spark, store)
    C.movie_means(current).write.parquet(new_work_dir(spark, "movie-means"))
    return current
