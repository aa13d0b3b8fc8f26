"""Recommender queries: typing, splitting, training input, ALS fit and scoring."""

import logging
import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import epoch_seconds_ts, month_key, plain_int
from marquee.operators import catalog as C
from marquee.operators import profiles as U
from marquee.operators import recommend as M
from marquee.operators.parsing import cap_users, parse_rating_lines, type_ratings
from marquee.operators.uptake import recommend_coverage, recommendation_uptake
from marquee.session import ensure_checkpoint_dir, new_work_dir
from marquee.schemas import CATALOG, LANDED_RATINGS, PROFILE
from marquee.sources import files, snapshots
from marquee.sources.files import write_partitions
from marquee.sources.tables import read_table

log = logging.getLogger(__name__)


def typed_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk ratings typed for the model: (seq, ingest_date, user, item, rating)."""
    return type_ratings(read_table(spark, base_dir, "rating_csv").select(
        "seq", "ingest_date", "user_id", "movie_id", "rating"))


def latest_month(spark: SparkSession, base_dir: str) -> str:
    """The yyyy-MM of the latest landed rating day (one aggregate row)."""
    row = read_table(spark, base_dir, "rating_csv").agg(month_key(F.max("ingest_date")).alias("m")).first()
    return row["m"]


def history_rows(profiles: DataFrame) -> DataFrame:
    """Stored history entries with integer user and item, as (user, item, rating)."""
    rows = U.explode_history(profiles)
    return rows.where(F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull()).select(
        "user", "item", "rating")


def month_range(month: str):
    """The first day of a yyyy-MM month and the first day of the next one."""
    year, mon = (int(x) for x in month.split("-"))
    start = date(year, mon, 1)
    end = date(year + mon // 12, mon % 12 + 1, 1)
    return start, end


def month_ratings(typed: DataFrame, month: str, cap: int | None = M.USER_CAP) -> DataFrame:
    """Typed ratings of one month (yyyy-MM of ingest_date) with user below the cap, if there is one.

    The month is a date range on ingest_date, which Parquet statistics and
    day partitions can prune on.
    """
    start, end = month_range(month)
    rows = typed.where((F.col("ingest_date") >= F.lit(start)) & (F.col("ingest_date") < F.lit(end)))
    return rows if cap is None else cap_users(rows, cap)


def monthly_training(spark: SparkSession, base_dir: str, month: str = None, cap: int = M.USER_CAP,
                     seed: int = M.SEED) -> DataFrame:
    """Every history entry plus the training part of the month's capped ratings."""
    month = month or latest_month(spark, base_dir)
    part2 = M.train_test_split(month_ratings(typed_ratings(spark, base_dir), month, cap), seed)
    return M.training_set(history_rows(read_table(spark, base_dir, "profile_state")),
                          part2.where(F.col("part") == "train"))


def type_ratings_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk ratings with integer user and item and a finite rating."""
    return typed_ratings(spark, base_dir).select("seq", "user", "item", "rating")


def cap_users_query(spark: SparkSession, base_dir: str, cap: int = M.USER_CAP) -> DataFrame:
    """Typed bulk ratings with user id below the cap."""
    return cap_users(typed_ratings(spark, base_dir), cap).select("seq", "user", "item", "rating")


def train_test_split_query(spark: SparkSession, base_dir: str, seed: int = M.SEED) -> DataFrame:
    """Typed bulk ratings marked 'train' or 'test' by a seeded hash of the pair."""
    return M.train_test_split(typed_ratings(spark, base_dir), seed).select(
        "seq", "user", "item", "rating", "part")


def training_set_query(spark: SparkSession, base_dir: str, seed: int = M.SEED) -> DataFrame:
    """Histories plus the training part of all typed bulk ratings."""
    train = M.train_test_split(typed_ratings(spark, base_dir), seed).where(F.col("part") == "train")
    return M.training_set(history_rows(read_table(spark, base_dir, "profile_state")), train)


def monthly_training_input_query(spark: SparkSession, base_dir: str, month: str = None) -> DataFrame:
    """The recommender's training rows for a month (default: the latest landed month)."""
    return monthly_training(spark, base_dir, month)


def als_train_query(spark: SparkSession, base_dir: str, month: str = None) -> DataFrame:
    """The user and item factors of one ALS fit on the month's training rows."""
    ensure_checkpoint_dir(spark)
    model = M.fit_als(monthly_training(spark, base_dir, month))
    return M.model_factors(model)


def _candidate_items(spark, base_dir):
    return C.candidate_movies(read_table(spark, base_dir, "catalog_state")).select("item").distinct()


def als_score_query(spark: SparkSession, base_dir: str, month: str = None) -> DataFrame:
    """Model scores of every typed bulk rating pair on a catalog movie, with the given rating."""
    ensure_checkpoint_dir(spark)
    model = M.fit_als(monthly_training(spark, base_dir, month))
    pairs = typed_ratings(spark, base_dir).join(_candidate_items(spark, base_dir), "item", "left_semi")
    return M.score_pairs(model, pairs.select("seq", "user", "item", "rating"))


def als_holdout_rmse_query(spark: SparkSession, base_dir: str, month: str = None, seed: int = M.SEED) -> DataFrame:
    """RMSE of the model on the held-out tenth of the month's ratings.

    Held-out pairs are removed from the histories before fitting, so no
    test pair is trained on.
    """
    ensure_checkpoint_dir(spark)
    month = month or latest_month(spark, base_dir)
    split = M.train_test_split(month_ratings(typed_ratings(spark, base_dir), month), seed)
    test = split.where(F.col("part") == "test")
    history = history_rows(read_table(spark, base_dir, "profile_state")).join(
        test.select("user", "item").distinct(), ["user", "item"], "left_anti")
    model = M.fit_als(M.training_set(history, split.where(F.col("part") == "train")))
    scored = M.score_pairs(model, test.select("user", "item", "rating"))
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("score"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("scored"),
    ).withColumn("month", F.lit(month)).withColumn("held_out", F.lit(test.count()))


def movie_ids_by_item(catalog: DataFrame) -> DataFrame:
    """(item, movie_id): one catalog movie id per integer item, the lowest string."""
    return catalog.select(plain_int("movie_id").alias("item"), "movie_id").where(F.col("item").isNotNull()).groupBy(
        "item").agg(F.min("movie_id").alias("movie_id"))


def recommendations(spark: SparkSession, profiles: DataFrame, catalog: DataFrame, training: DataFrame,
                    k: int = M.TOP_K) -> DataFrame:
    """(user_id, rank, movie_id, score) for every profile with an integer id, from one fit."""
    ensure_checkpoint_dir(spark)
    model = M.fit_als(training)
    model, twins = M.restrict_items(model, C.candidate_movies(catalog).select("item"), new_work_dir(spark, "recommend"), k)
    targets = profiles.select("user_id", plain_int("user_id").alias("user")).where(F.col("user").isNotNull())
    ranked = M.recommend_for_users(model, twins, targets.select("user"), k)
    return (targets.join(ranked, "user")
            .join(movie_ids_by_item(catalog), "item")
            .select("user_id", "rank", "movie_id", F.col("score").cast("float").alias("score")))


def store_recommendations(recs: DataFrame, out_dir: str, month: str) -> DataFrame:
    """Write a month's recommendations table under `out_dir`, replacing an earlier run, and read it back."""
    table = posixpath.join(out_dir, "recommendations")
    write_partitions(recs.withColumn("month", F.lit(month)), table, ["month"])
    return recs.sparkSession.read.parquet(table).where(F.col("month") == month).drop("month")


def refresh_recommendations(spark: SparkSession, base_dir: str, out_dir: str, month: str = None,
                            k: int = M.TOP_K, user_cap: int = M.USER_CAP) -> DataFrame:
    """The recommender job: one fit, a recommendations table, and refreshed profiles.

    The month's ratings train the model only for integer user ids below `user_cap`;
    stored histories always do.

    Writes `out_dir`/recommendations/month=M (user_id, rank, movie_id, score)
    and `out_dir`/profiles/month=M, where every profile keeps its history and
    gets its new list as full catalog records, best first, or an empty list
    when the model gave it no scores.  A rerun of a month replaces only that
    month's partitions.  A month with no landed ratings recommends
    nothing.  Returns the recommendations table, read back.
    """
    month = month or latest_month(spark, base_dir)
    if month_ratings(typed_ratings(spark, base_dir), month, cap=None).isEmpty():
        log.warning("no ratings archived for %s; nothing recommended", month)
        return spark.createDataFrame([], "user_id string, rank int, movie_id string, score float")
    profiles = read_table(spark, base_dir, "profile_state")
    catalog = read_table(spark, base_dir, "catalog_state")
    stored = store_recommendations(
        recommendations(spark, profiles, catalog, monthly_training(spark, base_dir, month, user_cap), k), out_dir, month)
    lists = U.hydrate_recommendations(stored.select("user_id", "rank", "movie_id"), catalog)
    refreshed = U.attach_recommendations(profiles, lists).withColumn("month", F.lit(month))
    write_partitions(refreshed, posixpath.join(out_dir, "profiles"), ["month"])
    return stored


def refresh_live_recommendations(spark: SparkSession, out_dir: str, month: str = None, k: int = M.TOP_K,
                                 user_cap: int | None = M.USER_CAP, before=date.max) -> DataFrame:
    """The recommender job on what the daily job keeps under `out_dir`.

    One model is fitted on the histories of the latest profile snapshot before the day `before` and a month of the
    ratings archive (by default the latest with rows up to then; integer user ids below `user_cap`, if there is one).
    Writes the month's recommendations table and, for the day of that snapshot, every
    profile's new list, which the next daily run attaches to the profiles.  A month
    without archived ratings recommends nothing.  Returns the recommendations table.
    """
    state, archive = posixpath.join(out_dir, "state"), posixpath.join(out_dir, "archive")
    day = snapshots.latest_before(spark, posixpath.join(state, "profiles"), before)
    month = month or spark.read.parquet(archive).where(F.col("ingest_date") <= F.lit(day)).agg(F.max("month")).first()[0]
    rated = type_ratings(files.scan_month(spark, archive, month, LANDED_RATINGS).where(F.col("ingest_date") <= F.lit(day))
                         .select("user_id", "movie_id", "rating"))
    if month is None or rated.isEmpty():
        log.warning("no ratings archived for %s; nothing recommended", month)
        return spark.createDataFrame([], "user_id string, rank int, movie_id string, score float")
    profiles = snapshots.read_snapshot(spark, posixpath.join(state, "profiles"), day, PROFILE)
    catalog = snapshots.read_snapshot(spark, posixpath.join(state, "catalog"), day, CATALOG)
    part = M.train_test_split(rated if user_cap is None else cap_users(rated, user_cap)).where(F.col("part") == "train")
    stored = store_recommendations(
        recommendations(spark, profiles, catalog, M.training_set(history_rows(profiles), part), k), out_dir, month)
    lists = U.attach_recommendations(profiles, U.hydrate_recommendations(stored.select("user_id", "rank", "movie_id"), catalog))
    snapshots.write_snapshot(lists.select("user_id", "recommendations"), posixpath.join(state, "recommendations"), day)
    return stored


def recommend_query(spark: SparkSession, base_dir: str, month: str = None, k: int = M.TOP_K) -> DataFrame:
    """Every profile's k best catalog movies from one ALS fit on the month's training rows."""
    return refresh_recommendations(spark, base_dir, new_work_dir(spark, "recommend"), month, k)


def recommend_single_user_query(spark: SparkSession, base_dir: str, user_id: str = None, month: str = None,
                                k: int = M.TOP_K) -> DataFrame:
    """The per-user recipe: one fit on a user's history plus the month's training part.

    The default user is the integer-id profile with the longest history.
    """
    profiles = read_table(spark, base_dir, "profile_state")
    if user_id is None:
        user_id = (profiles.where(plain_int("user_id").isNotNull())
                   .orderBy(F.desc(F.size(F.coalesce("history", F.array()))), "user_id").first()["user_id"])
    month = month or latest_month(spark, base_dir)
    one = profiles.where(F.col("user_id") == F.lit(user_id))
    part2 = M.train_test_split(month_ratings(typed_ratings(spark, base_dir), month)).where(F.col("part") == "train")
    training = M.training_set(history_rows(one), part2)
    return recommendations(spark, one, read_table(spark, base_dir, "catalog_state"), training, k)


def recommend_coverage_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: the share of catalog movies that anyone's latest top 20 contains."""
    return recommend_coverage(read_table(spark, base_dir, "rec_lists"), read_table(spark, base_dir, "catalog_state"))


def recommendation_uptake_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: how the ratings that followed the stored lists relate to them."""
    ratings = parse_rating_lines(read_table(spark, base_dir, "rating_lines")).withColumn("ts", epoch_seconds_ts("rated_at"))
    return recommendation_uptake(read_table(spark, base_dir, "rec_lists"), ratings.where(F.col("ts").isNotNull()))


def tune_recommender(histories: DataFrame, month: DataFrame, ranks=(10, 20), regularizations=(0.01, 0.1)) -> DataFrame:
    """One row per setting of the factor model: its error on held-out ratings, and which setting to choose.

    `histories` and `month` hold (user, item, rating).  A tenth of the month's pairs is held out, and
    no rating of those pairs is trained on, from either table.  Pairs whose user or movie the training rows don't
    know cannot be scored.  `baseline_rmse` is the error of always predicting the mean training rating;
    a setting worth using beats it.  The chosen setting has the lowest error, on ties the lower
    rank, then the lower regularization; without scored pairs, none is chosen.
    """
    spark, work = month.sparkSession, new_work_dir(month.sparkSession, "tuning")
    ensure_checkpoint_dir(spark)

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(posixpath.join(work, name))
        return spark.read.parquet(posixpath.join(work, name))

    split = M.train_test_split(month)
    held_out = kept(split.where("part = 'test'").select("user", "item", "rating"), "held-out")
    pairs = held_out.select("user", "item").distinct()
    training = kept(M.training_set(histories.join(pairs, ["user", "item"], "left_anti"), split.where("part = 'train'")), "training")
    scored = kept(held_out.join(training.select("user").distinct(), "user", "left_semi").join(training.select("item").distinct(), "item", "left_semi"), "scored")
    n, mean = scored.count(), training.agg(F.avg("rating")).first()[0]

    def rmse(rows: DataFrame, prediction) -> float | None:
        return rows.agg(F.sqrt(F.avg(F.pow(F.col("rating") - prediction, 2)))).first()[0]

    baseline = rmse(scored, F.lit(mean)) if n else None
    errors = {(rank, reg): rmse(M.score_pairs(M.fit_als(training, rank=rank, reg_param=reg), scored), F.col("score")) if n else None
              for rank in ranks for reg in regularizations}
    best = min(errors, key=lambda setting: (errors[setting], *setting)) if n else None
    total = held_out.count()
    return spark.createDataFrame([(*setting, total, n, error, baseline, setting == best) for setting, error in errors.items()],
                                 "rank int, regularization double, held_out bigint, scored bigint, rmse double, baseline_rmse double, chosen boolean")


def tune_recommender_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four settings compared on the latest month's ratings, with all stored histories to train on."""
    everyone = month_ratings(typed_ratings(spark, base_dir), latest_month(spark, base_dir), cap=None)
    return tune_recommender(history_rows(read_table(spark, base_dir, "profile_state")).where(F.abs("rating") < float("inf")), everyone)
