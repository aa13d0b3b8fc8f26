"""Catalog operators on a small two-day fixture of made-up movies and ratings."""

from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators.parsing import project_movies, valid_ratings
from marquee.schemas import MOVIE_FIELDS


def _films(spark, rows):
    out = []
    for seq, day, movie_id, title, genres in rows:
        rec = {f: None for f in MOVIE_FIELDS}
        rec.update(movie_id=movie_id, title=title, genres=genres)
        out.append((seq, day, "load-" + day) + tuple(rec[f] for f in MOVIE_FIELDS))
    ddl = "seq bigint, ingest_date string, load_id string, " + ", ".join(f"{f} string" for f in MOVIE_FIELDS)
    return spark.createDataFrame(out, ddl).withColumn("ingest_date", F.col("ingest_date").cast("date"))


FILMS = [
    (1, "2017-09-30", "10", "Paper Harbor", "[{'id': 16, 'name': 'Animation'}, {'id': 35, 'name': 'Comedy'}]"),
    (2, "2017-09-30", "20", "Salt, Iron", "[{'id': 18, 'name': 'Drama'}]"),
    (3, "2017-09-30", "30", "Quiet Orbit", "[]"),
    (4, "2017-09-30", "10", "Paper Harbor II", "[]"),
    (5, "2017-09-30", "x7", "Bad Key", "[{'id': 1"),
    (6, "2017-10-01", "40", "Late Arrival", None),
]
RATINGS = [
    (1, "2017-09-30", "1", "10", "4.0", "1204455600"), (2, "2017-09-30", "1", "10", "3.0", "1204455659"),
    (3, "2017-09-30", "2", "10", "4.5", "1204455660"), (4, "2017-09-30", "2", "20", "2.0", "1204455599"),
    (5, "2017-09-30", "2", "40", "5.0", "1300000000"), (6, "2017-10-01", "3", "10", "1.0", "1488454199"),
    (7, "2017-10-01", "1", "20", "5.0", "1488454200"), (8, "2017-10-01", "10000", "40", "3.5", "1400000000"),
    (9, "2017-10-01", "9999", "99", "0.5", "1400000000.25"), (10, "2017-10-01", "3", "20", "2.5", "1400000000"),
]


def _ratings(spark):
    return spark.createDataFrame(RATINGS, "seq bigint, ingest_date string, user_id string, movie_id string, "
                                          "rating string, rated_at string").withColumn(
        "ingest_date", F.col("ingest_date").cast("date"))


def _empty_catalog(spark):
    return spark.createDataFrame([], C.CATALOG)


def test_two_days(spark):
    films, ratings = _films(spark, FILMS), valid_ratings(_ratings(spark))
    catalog = _empty_catalog(spark)
    for day in ("2017-09-30", "2017-10-01"):
        movies = project_movies(films.where(F.col("ingest_date") == day))
        catalog = C.add_new_movies(catalog, movies, order=["seq"])
        delta = C.movie_stats_delta(ratings.where(F.col("ingest_date") == day))
        catalog = C.merge_movie_stats(catalog, delta)
    got = {r.movie_id: (r.title, r.rating_count, r.rating_sum, round(r.rating_avg, 6)) for r in catalog.collect()}
    assert got == {
        "10": ("Paper Harbor", 4, 12.5, 3.125),
        "20": ("Salt, Iron", 3, 9.5, round(9.5 / 3, 6)),
        "30": ("Quiet Orbit", 0, 0.0, 0.0),
        "40": ("Late Arrival", 1, 3.5, 3.5),
        "x7": ("Bad Key", 0, 0.0, 0.0),
    }
    labels = {r.item: (r.title, r.genre_label) for r in C.candidate_movies(catalog).collect()}
    assert labels == {10: ("Paper Harbor", "Animation Comedy "), 20: ("Salt, Iron", "Drama "),
                      30: ("Quiet Orbit", "s/g"), 40: ("Late Arrival", "s/g")}


def test_title_index_and_replace(spark):
    films = _films(spark, FILMS + [(7, "2017-10-01", "30", None, None), (8, "2017-10-01", " 30", "Spaced", None)])
    titles = {r.movie_id: r.title for r in C.title_index(films).collect()}
    assert titles == {"10": "Paper Harbor", "20": "Salt, Iron", "30": "Quiet Orbit", "x7": "Bad Key",
                      "40": "Late Arrival", " 30": "Spaced"}
    catalog = C.add_new_movies(_empty_catalog(spark), project_movies(films.where(F.col("seq") <= 3)))
    latest = C.latest_by_key(project_movies(films), "movie_id", ["seq"]).drop("seq", "ingest_date", "load_id")
    replaced = {r.movie_id: r.title for r in C.replace_by_key(catalog, latest, "movie_id").collect()}
    assert replaced == {"10": "Paper Harbor II", "20": "Salt, Iron", "30": None}


def test_documents_round_trip(spark):
    catalog = C.add_new_movies(_empty_catalog(spark), project_movies(_films(spark, FILMS)))
    docs = C.catalog_documents(catalog)
    assert '"titleMovie":"Salt, Iron"' in docs.where("movie_id = '20'").first().doc
    back = C.read_catalog_documents(docs)
    assert back.exceptAll(C.conform(catalog)).count() == 0 and C.conform(catalog).exceptAll(back).count() == 0
