"""Catalog queries: titles, new movies, statistics, lookups and candidates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import genre_label, parse_genres
from marquee.operators import catalog as C
from marquee.operators.events import encode_events, enrich_titles
from marquee.operators.parsing import (
    movie_rejects, parse_movie_lines, parse_rating_lines, project_movies, rating_rejects, valid_ratings,
)
from marquee.plans.daily import ORDER, day_movies, inputs_from_tables
from marquee.sources.tables import read_table

STATS = ["rating_count", "rating_sum", "rating_avg"]


def title_index_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest non-null title of each movie id in the landed movie rows."""
    return C.title_index(read_table(spark, base_dir, "film_csv"))


def daily_movie_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ingest day and movie: the number and sum of valid ratings."""
    return C.daily_movie_stats(valid_ratings(read_table(spark, base_dir, "rating_csv")))


def add_new_movies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog after inserting every unseen movie id of the movie files, first row winning."""
    catalog = read_table(spark, base_dir, "catalog_state")
    new = project_movies(read_table(spark, base_dir, "film_csv"))
    return C.add_new_movies(catalog, new, order=["seq"]).select("movie_id", "title", *STATS)


def insert_records_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next catalog snapshot with every movie file row appended, unchecked."""
    catalog = read_table(spark, base_dir, "catalog_state")
    new = project_movies(read_table(spark, base_dir, "film_csv")).where(F.col("movie_id") != "")
    return C.insert_records(catalog, new).select("movie_id", "title", *STATS)


def replace_by_key_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog with whole records replaced by each movie id's latest file row."""
    catalog = read_table(spark, base_dir, "catalog_state")
    new = C.latest_by_key(project_movies(read_table(spark, base_dir, "film_csv")), "movie_id", ["seq"])
    return C.replace_by_key(catalog, new.drop("seq", "ingest_date", "load_id"), "movie_id").select(
        "movie_id", "title", *STATS)


def merge_movie_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog with the rating topic's counts and sums folded in."""
    catalog = read_table(spark, base_dir, "catalog_state")
    delta = C.movie_stats_delta(parse_rating_lines(read_table(spark, base_dir, "rating_lines")))
    return C.merge_movie_stats(catalog, delta).select("movie_id", *STATS)


def lookup_movie_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog records for every movie id the bulk ratings mention."""
    ids = read_table(spark, base_dir, "rating_csv").where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return C.lookup_movies(read_table(spark, base_dir, "catalog_state"), ids)


def candidate_movies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendable movies: integer id, title and genre label with defaults."""
    return C.candidate_movies(read_table(spark, base_dir, "catalog_state"))


def genre_label_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog movie's genre list rendered as text."""
    return read_table(spark, base_dir, "catalog_state").select("movie_id", genre_label("genres").alias("label"))


def parse_genres_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie file row's genre text parsed into a list of (id, name)."""
    return read_table(spark, base_dir, "film_csv").select("seq", parse_genres("genres").alias("genres"))


def project_movies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie file rows as catalog records with zero statistics."""
    return project_movies(read_table(spark, base_dir, "film_csv")).drop("ingest_date", "load_id")


def parse_movie_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie messages with enough fields as catalog records."""
    return parse_movie_lines(read_table(spark, base_dir, "movie_lines")).drop("arrived_at")


def parse_rating_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating messages that can become ratings, split into typed fields."""
    return parse_rating_lines(read_table(spark, base_dir, "rating_lines")).select(
        "msg_partition", "msg_offset", "user_id", "movie_id", "rating", "rated_at")


def reject_bad_ratings_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rating rows and messages with the reason for each."""
    return rating_rejects(read_table(spark, base_dir, "rating_csv"), read_table(spark, base_dir, "rating_lines"))


def reject_bad_movies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined movie rows and messages with the reason for each."""
    return movie_rejects(read_table(spark, base_dir, "film_csv"), read_table(spark, base_dir, "movie_lines"))


def enrich_titles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rating messages with their catalog title, or the movie id as title."""
    ratings = parse_rating_lines(read_table(spark, base_dir, "rating_lines"))
    return enrich_titles(ratings, read_table(spark, base_dir, "catalog_state")).select(
        "msg_partition", "msg_offset", "user_id", "movie_id", "rating", "title")


def encode_events_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rating messages as enriched JSON events."""
    ratings = parse_rating_lines(read_table(spark, base_dir, "rating_lines"))
    enriched = enrich_titles(ratings, read_table(spark, base_dir, "catalog_state"))
    return encode_events(enriched, keep=("msg_partition", "msg_offset"))


def document_json_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog record as a JSON document with the stored field names."""
    return C.catalog_documents(read_table(spark, base_dir, "catalog_state"))


def scan_catalog_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole catalog, nested genres included."""
    return read_table(spark, base_dir, "catalog_state").select("movie_id", "title", *STATS, "genres")


def ignored_corrections_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie fields whose last landed text differs from the catalog's."""
    landed = day_movies(inputs_from_tables(spark, base_dir, date.min, date.max))
    return C.ignored_corrections(read_table(spark, base_dir, "catalog_state"), landed, ["day", *ORDER])
