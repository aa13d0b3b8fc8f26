"""What became of the stored recommendation lists: coverage of the catalog, and ratings that followed.

Lists hold list_id (ascending in the order of storing), month, created_at, user_id and movie_ids, best first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP_K = 20


def _first(k: int) -> Column:
    return F.slice(F.coalesce("movie_ids", F.array().cast("array<string>")), 1, k)


def recommend_coverage(lists: DataFrame, catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """(month, users, covered, movies, coverage): the share of catalog movies in anyone's first k, per month.

    A user's latest list of a month counts, even if it is null or empty.
    """
    latest = lists.groupBy("month", "user_id").agg(F.max_by(_first(k), "list_id").alias("top"))
    users = latest.groupBy("month").agg(F.count(F.lit(1)).alias("users"))
    covered = (latest.select("month", F.explode("top").alias("movie_id")).distinct()
               .join(catalog.select("movie_id"), "movie_id", "left_semi").groupBy("month").agg(F.count(F.lit(1)).alias("covered")))
    movies = catalog.count()
    share = F.col("covered") / F.lit(movies or None)
    return (users.join(covered, "month", "left").withColumn("covered", F.coalesce("covered", F.lit(0).cast("bigint")))
            .select("month", "users", "covered", F.lit(movies).cast("bigint").alias("movies"), share.alias("coverage")))


def recommendation_uptake(lists: DataFrame, ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per month of the lists: how many ratings followed them, how many were of recommended movies, and both means.

    `ratings` hold user_id, movie_id, rating and ts.  A rating belongs to its user's latest list stored at or before
    ts (the highest list_id at the same moment), and is a hit when its movie is among the first k.

    A user has a few lists a month, so they travel as one row per user; ratings stay separate rows, which
    lets Spark split those of a very active user over tasks.
    """
    by_user = lists.groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct("created_at", "list_id", "month", _first(k).alias("top")))).alias("lists"))
    earlier = F.filter("lists", lambda stored: stored["created_at"] <= F.col("ts"))
    rated = (ratings.select("user_id", "movie_id", "rating", "ts").join(by_user, "user_id")
             .select("movie_id", "rating", F.get(earlier, F.size(earlier) - 1).alias("last")).where(F.col("last").isNotNull())
             .select(F.col("last.month").alias("month"), "rating", F.coalesce(F.array_contains("last.top", F.col("movie_id")), F.lit(False)).alias("hit")))
    followed = rated.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_if("hit").alias("hits"),
        F.avg(F.when(F.col("hit"), F.col("rating"))).alias("hit_rating"), F.avg(F.when(~F.col("hit"), F.col("rating"))).alias("other_rating"))
    stored = lists.groupBy("month").agg(F.count(F.lit(1)).alias("lists"))
    none = F.lit(0).cast("bigint")
    return stored.join(followed, "month", "left").select(
        "month", "lists", F.coalesce("ratings", none).alias("ratings"), F.coalesce("hits", none).alias("hits"),
        (F.col("hits") / F.col("ratings")).alias("hit_share"), "hit_rating", "other_rating")
