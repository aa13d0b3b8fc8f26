"""User profiles: rating histories and the last stored recommendations.

Histories are arrays of (movie_id, rating) in arrival order, repeats kept.
Training reads them as flat rows (`explode_history`) so that a very active
user never becomes one large record in a task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import plain_int
from marquee.schemas import HISTORY, RECOMMENDATIONS


def _ordered_pairs(order):
    """sort_array over (order..., movie_id, rating) structs, then keep the pair."""
    def build(rows_col):
        return F.transform(
            F.sort_array(rows_col),
            lambda x: F.struct(x["movie_id"].alias("movie_id"), x["rating"].alias("rating")))
    return build


def pairs_by_user(ratings: DataFrame, order, keys=("user_id",), name="pairs") -> DataFrame:
    """Each key's (movie_id, rating) pairs as a list ordered by `order`, repeats kept."""
    order = [order] if isinstance(order, str) else list(order)
    rows = F.collect_list(F.struct(*[F.col(c) for c in order], F.col("movie_id"), F.col("rating")))
    return ratings.groupBy(*keys).agg(_ordered_pairs(order)(rows).cast(HISTORY).alias(name))


def daily_user_history(ratings: DataFrame) -> DataFrame:
    """Per (ingest_date, user_id): the day's (movie_id, rating) pairs by ascending seq."""
    return pairs_by_user(ratings, "seq", keys=("ingest_date", "user_id"))


def merge_user_history(profiles: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Append each user's new pairs to the stored history; create missing profiles.

    `new_pairs` holds (user_id, pairs).  Recommendations are kept as stored
    and are null for new users; users without new pairs are unchanged.
    """
    joined = profiles.join(new_pairs, "user_id", "full")
    history = F.when(F.col("pairs").isNull(), F.col("history")).otherwise(
        F.concat(F.coalesce(F.col("history"), F.array().cast(HISTORY)), F.col("pairs")))
    return joined.select("user_id", history.cast(HISTORY).alias("history"),
                         F.col("recommendations").cast(RECOMMENDATIONS).alias("recommendations"))


def explode_history(profiles: DataFrame) -> DataFrame:
    """One row per history entry: user_id, pos, movie_id, rating, and integer user and item."""
    rows = profiles.select("user_id", F.posexplode("history").alias("pos", "entry"))
    return rows.select(
        "user_id", F.col("pos").cast("int").alias("pos"),
        F.col("entry.movie_id").alias("movie_id"), F.col("entry.rating").alias("rating"),
        plain_int("user_id").alias("user"), plain_int("entry.movie_id").alias("item"))


def history_tokens(profiles: DataFrame) -> DataFrame:
    """Each history as movie:rating text tokens; '4.0' for 4, 'null' for a null rating."""
    tokens = F.transform(
        F.coalesce(F.col("history"), F.array().cast(HISTORY)),
        lambda x: F.concat(F.coalesce(x["movie_id"], F.lit("null")), F.lit(":"),
                           F.coalesce(x["rating"].cast("string"), F.lit("null"))))
    return profiles.select("user_id", tokens.alias("tokens"))


def lookup_users(profiles: DataFrame, ids: DataFrame) -> DataFrame:
    """For each requested user_id: found, history_size and has_recommendations."""
    found = profiles.select(
        "user_id", F.lit(True).alias("found"),
        F.size(F.coalesce(F.col("history"), F.array().cast(HISTORY))).cast("int").alias("history_size"),
        F.col("recommendations").isNotNull().alias("has_recommendations"))
    return ids.select("user_id").join(found, "user_id", "left").select(
        "user_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "history_size", "has_recommendations")


def hydrate_recommendations(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace ranked movie ids with their full catalog records, in rank order.

    `ranked` holds (user_id, rank, movie_id), or (user_id, rank) for users
    with an empty list, where movie_id is null.  Ids missing from the
    catalog are left out without gaps; every user of `ranked` gets a row.
    """
    movies = catalog.select("movie_id", F.struct("movie_id", "title", "rating_avg", "genres").alias("movie"))
    hits = ranked.where(F.col("movie_id").isNotNull()).join(movies, "movie_id")
    lists = hits.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "movie"))), lambda x: x["movie"])
        .alias("recommendations"))
    users = ranked.select("user_id").distinct()
    return users.join(lists, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("recommendations"), F.array().cast(RECOMMENDATIONS)).cast(RECOMMENDATIONS)
        .alias("recommendations"))


def stored_ranking(profiles: DataFrame) -> DataFrame:
    """(user_id, rank, movie_id) of each non-null stored list, rank from 1.

    A user whose stored list is empty gives one row with null rank and id.
    """
    rows = profiles.where(F.col("recommendations").isNotNull()).select(
        "user_id", F.posexplode_outer("recommendations").alias("pos", "movie"))
    return rows.select("user_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("movie.movie_id").alias("movie_id"))


def attach_recommendations(profiles: DataFrame, lists: DataFrame, targets: DataFrame = None) -> DataFrame:
    """Overwrite targeted profiles' recommendations, keeping histories.

    `lists` holds (user_id, recommendations).  A target without a list gets
    an empty list; profiles outside `targets` (all profiles by default) keep
    their stored list.
    """
    new = lists.select("user_id", F.col("recommendations").alias("_new"), F.lit(True).alias("_has"))
    df = profiles.join(new, "user_id", "left")
    if targets is None:
        is_target = F.lit(True)
    else:
        df = df.join(targets.select("user_id").distinct().withColumn("_target", F.lit(True)), "user_id", "left")
        is_target = F.coalesce(F.col("_target"), F.lit(False))
    recs = (F.when(F.col("_has"), F.col("_new"))
            .when(is_target, F.array().cast(RECOMMENDATIONS))
            .otherwise(F.col("recommendations")))
    return df.select("user_id", "history", recs.cast(RECOMMENDATIONS).alias("recommendations"))
