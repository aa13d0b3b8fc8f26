"""The movie catalog: one record per movie id with rating count, sum and mean.

The catalog is a snapshot table.  Jobs read one snapshot and write the
next one; nothing is updated in place, so every step can be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import genre_label, is_blank, plain_int
from marquee.schemas import CATALOG, CATALOG_TEXT_COLUMNS

# Candidate defaults for a missing title or genre list.
NO_TITLE = "s/t"
NO_GENRES = "s/g"


def first_by_key(rows: DataFrame, key: str, order) -> DataFrame:
    """The row with the lowest `order` for each key.

    An aggregate (min_by over the whole row) rather than a window, so each
    task pre-aggregates its rows before the shuffle and a key holding a
    large share of all rows never lands whole in one task.
    """
    return _pick_by_key(rows, key, order, F.min_by)


def latest_by_key(rows: DataFrame, key: str, order) -> DataFrame:
    """The row with the highest `order` for each key; see `first_by_key`."""
    return _pick_by_key(rows, key, order, F.max_by)


def _pick_by_key(rows, key, order, pick):
    order = [order] if isinstance(order, str) else list(order)
    others = [c for c in rows.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = rows.groupBy(key).agg(pick(F.struct(*others), ordering).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])


def title_index(film_rows: DataFrame) -> DataFrame:
    """(movie_id, title): the title of each id's lowest-seq row with a non-null title."""
    rows = film_rows.where(F.col("title").isNotNull() & ~is_blank("movie_id"))
    return rows.groupBy("movie_id").agg(F.min_by("title", "seq").alias("title"))


def daily_movie_stats(ratings: DataFrame) -> DataFrame:
    """Per (ingest_date, movie_id): number of ratings and their sum, repeats included."""
    return ratings.groupBy("ingest_date", "movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))


def movie_stats_delta(ratings: DataFrame) -> DataFrame:
    """Per movie_id: (delta_count, delta_sum) of a batch of ratings."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("delta_count"), F.sum("rating").alias("delta_sum"))


def conform(df: DataFrame, schema=CATALOG) -> DataFrame:
    """Select and cast to a table schema; missing columns become null."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def add_new_movies(catalog: DataFrame, new_movies: DataFrame, order=("seq",)) -> DataFrame:
    """Insert movies whose id is not in the catalog; existing records never change.

    For each new non-empty id the row with the lowest `order` wins; later
    rows of that id, and rows of ids already present, change nothing.
    """
    candidates = new_movies.where(~is_blank("movie_id"))
    first = first_by_key(candidates, "movie_id", list(order))
    fresh = first.join(catalog.select("movie_id"), "movie_id", "left_anti")
    return conform(catalog).unionByName(conform(fresh))


def insert_records(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Append records to the catalog as the next snapshot, with no key check."""
    return conform(catalog).unionByName(conform(records))


def replace_by_key(current: DataFrame, replacements: DataFrame, key: str) -> DataFrame:
    """Replace whole records by key; replacement keys not present are not inserted.

    `replacements` must hold one row per key.
    """
    kept = current.join(replacements.select(key), key, "left_anti")
    replaced = replacements.join(current.select(key), key, "left_semi")
    cols = current.columns
    return kept.select(*cols).unionByName(replaced.select(*cols))


def merge_movie_stats(catalog: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold (delta_count, delta_sum) per movie into the catalog and recompute the mean.

    Deltas of movies absent from the catalog are dropped; movies without a
    delta keep their stored values.  The mean is sum / count in double
    precision, 0 when the count is 0.
    """
    joined = catalog.join(delta, "movie_id", "left")
    count = F.col("rating_count") + F.coalesce(F.col("delta_count"), F.lit(0))
    total = F.col("rating_sum") + F.coalesce(F.col("delta_sum"), F.lit(0.0))
    mean = F.when(count > 0, total / count).otherwise(F.lit(0.0))
    has = F.col("delta_count").isNotNull()
    return joined.select(*[
        F.when(has, count).otherwise(F.col("rating_count")).alias("rating_count") if c == "rating_count"
        else F.when(has, total).otherwise(F.col("rating_sum")).alias("rating_sum") if c == "rating_sum"
        else F.when(has, mean).otherwise(F.col("rating_avg")).alias("rating_avg") if c == "rating_avg"
        else F.col(c)
        for c in catalog.columns
    ])


def lookup_movies(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """For each requested movie_id: found, title and rating_count (null when unknown)."""
    found = catalog.select("movie_id", "title", "rating_count", F.lit(True).alias("found"))
    return ids.select("movie_id").join(found, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "title", "rating_count")


def candidate_movies(catalog: DataFrame) -> DataFrame:
    """Recommendable movies: (item, title, genre_label) for plain-integer ids.

    A null or empty title becomes 's/t'; a null or empty genre list 's/g'.
    """
    item = plain_int("movie_id")
    title = F.when(is_blank("title"), F.lit(NO_TITLE)).otherwise(F.col("title"))
    label = F.when(F.col("genres").isNull() | (F.size("genres") == 0), F.lit(NO_GENRES)).otherwise(
        genre_label("genres"))
    return catalog.where(item.isNotNull()).select(item.alias("item"), title.alias("title"), label.alias("genre_label"))


# Stored document field names of a catalog record, in document order.
DOCUMENT_FIELDS = [
    ("movie_id", "idMovie"),
    ("title", "titleMovie"),
    ("original_title", "originalTitleMovie"),
    ("overview", "overviewMovie"),
    ("homepage", "homepageMovie"),
    ("imdb_id", "imdbIdMovie"),
    ("original_language", "originalLanguageMovie"),
    ("poster_path", "posterPathMovie"),
    ("release_date", "releaseDateMovie"),
    ("tagline", "taglineMovie"),
    ("rating_count", "numValorations"),
    ("rating_sum", "sumValorations"),
    ("rating_avg", "avgValorations"),
    ("genres", "genresMovie"),
]


def catalog_documents(catalog: DataFrame) -> DataFrame:
    """(movie_id, doc): each record as a JSON document; null values are omitted."""
    doc = F.to_json(F.struct(*[F.col(c).alias(d) for c, d in DOCUMENT_FIELDS]), {"ignoreNullFields": "true"})
    return catalog.select("movie_id", doc.alias("doc"))


def read_catalog_documents(docs: DataFrame) -> DataFrame:
    """Catalog records decoded from their JSON documents."""
    types = {f.name: f.dataType for f in CATALOG.fields}
    ddl = ", ".join(f"{d} {types[c].simpleString()}" for c, d in DOCUMENT_FIELDS)
    s = F.from_json("doc", ddl)
    return docs.select(*[s[d].alias(c) for c, d in DOCUMENT_FIELDS])


def ignored_corrections(catalog: DataFrame, landed: DataFrame, order) -> DataFrame:
    """(movie_id, field, kept, latest, landed_on): texts of the last landed record that the catalog did not take.

    The catalog keeps the record a movie came with: its own, or else the first that landed.
    `landed` holds catalog records with their `day` and the columns of `order`.  Null and empty texts are equal.
    """
    fields = [c for c in CATALOG_TEXT_COLUMNS if c != "movie_id"]
    place = F.struct(*order)
    ends = landed.where(~is_blank("movie_id")).groupBy("movie_id").agg(
        F.min_by(F.struct(*fields), place).alias("first"), F.max_by(F.struct("day", *fields), place).alias("last"))
    stored = catalog.select("movie_id", F.struct(*fields).alias("stored"))
    both = ends.join(stored, "movie_id", "left").withColumn("kept", F.coalesce("stored", "first"))

    def text(record: str, field: str):
        return F.nullif(F.col(f"{record}.{field}"), F.lit(""))

    rows = both.select("movie_id", F.col("last.day").alias("landed_on"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), text("kept", f).alias("kept"), text("last", f).alias("latest")) for f in fields])).alias("f"))
    return rows.select("movie_id", "f.*", "landed_on").where(~F.col("kept").eqNullSafe(F.col("latest"))).select(
        "movie_id", "field", "kept", "latest", "landed_on")
