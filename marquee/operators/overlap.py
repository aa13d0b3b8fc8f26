"""Which movies share most raters: exact overlap counts between all movies.

Counting users per pair of movies is a sparse matrix product: movies by users, times users by movies.
Spark deals the users to tasks, a very long history in many parts, and each task adds its pairs up in arrays
before they are shuffled.  No row is ever made for one user's pair, and no history is cut short.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import new_work_dir

TOP_K = 20
MIN_COMMON = 2
# Movies of one user that meet in a piece of work; longer histories make several pieces.
PART = 1000
# Pairs a task gathers before it adds them up.
GATHERED = 4_000_000


def numbered_movies(profiles: DataFrame, min_raters: int) -> DataFrame:
    """(movie_id, raters, number) of movies with enough raters, numbered in the order of their ids."""
    spark = profiles.sparkSession
    path = new_work_dir(spark, "movies")
    movies = rated_movies(profiles).select(F.explode("movies").alias("movie_id")).groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    movies.where(F.col("raters") >= min_raters).orderBy("movie_id").withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    # One row for each part of the sorted table.
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(parts.withColumn("_start", F.coalesce(before, F.lit(0))), "_part").select(
        "movie_id", "raters", (F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).alias("number"))


def rated_movies(profiles: DataFrame) -> DataFrame:
    """(user_id, movies): the distinct movies in each history."""
    ids = F.filter(F.transform("history", lambda entry: entry["movie_id"]), lambda movie: movie.isNotNull())
    return profiles.select("user_id", F.array_distinct(ids).alias("movies"))


def _history_parts(histories: DataFrame) -> DataFrame:
    """(a, b): every two parts of each history, and each part with itself."""
    parts = F.ceil(F.size("rated") / PART).cast("int") - 1
    first = histories.select("user_id", "rated", F.explode(F.sequence(F.lit(0), parts)).alias("i"))
    both = first.select("user_id", "rated", "i", F.explode(F.sequence("i", parts)).alias("j"))

    def part(i: str):
        return F.slice("rated", F.col(i) * PART + 1, F.lit(PART))

    return both.select("user_id", "i", "j", part("i").alias("a"), part("j").alias("b")).repartition("user_id", "i", "j").select("i", "j", "a", "b")


def _count_pairs(blocks: int):
    """Users per pair of movies, added up within the task; a row holds the pairs of one block as packed numbers."""

    def packed(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        block = (pairs >> np.uint64(32)) * np.uint64(31) + (pairs & np.uint64(0xFFFFFFFF)) & np.uint64(0xFFFFFFFF)
        block = (block % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        bounds = np.searchsorted(block[order], np.arange(blocks + 1))
        filled = np.flatnonzero(np.diff(bounds))
        return pa.RecordBatch.from_pydict({"block": pa.array(filled, pa.int32())} | {
            name: pa.array([values[order[bounds[b]:bounds[b + 1]]].tobytes() for b in filled], pa.binary()) for name, values in (("pairs", pairs), ("counts", counts))})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for i, j, a, b in zip(*(batch.column(c) for c in ("i", "j", "a", "b"))):
                a, b = (np.sort(x.values.to_numpy()).astype(np.uint64) for x in (a, b))
                low, high = np.minimum(a[:, None], b), np.maximum(a[:, None], b)
                pairs = low << np.uint64(32) | high
                gathered.append(pairs[np.triu_indices(len(a), 1)] if i == j else pairs.ravel())
                size += len(gathered[-1])
                if size >= GATHERED:
                    yield packed(*np.unique(np.concatenate(gathered), return_counts=True))
                    gathered, size = [], 0
        if size:
            yield packed(*np.unique(np.concatenate(gathered), return_counts=True))

    return run


def _add_pairs(min_common: int):
    def run(rows: pa.Table) -> pa.Table:
        pairs, counts = (np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in (("pairs", np.uint64), ("counts", np.int64)))
        found, which = np.unique(pairs, return_inverse=True)
        common = np.zeros(len(found), np.int64)
        np.add.at(common, which, counts)
        found, common = found[common >= min_common], common[common >= min_common]
        return pa.table({"a": (found >> np.uint64(32)).astype(np.int64), "b": (found & np.uint64(0xFFFFFFFF)).astype(np.int64), "common": common})

    return run


def similar_movies(profiles: DataFrame, k: int = TOP_K, min_common: int = MIN_COMMON) -> DataFrame:
    """(movie_id, position, similar_id, common, similarity): each movie's k most similar movies.

    `common` users rated both movies, and similarity is their share of the users who rated at
    least one.  Repeated ratings and their values don't matter.  Pairs with fewer than `min_common` common users
    are left out; ties go to the lower similar_id.
    """
    spark = profiles.sparkSession
    movies = numbered_movies(profiles, min_common)
    histories = (rated_movies(profiles).select("user_id", F.explode("movies").alias("movie_id")).join(movies, "movie_id")
                 .groupBy("user_id").agg(F.collect_list("number").alias("rated")).where(F.size("rated") > 1))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (_history_parts(histories).mapInArrow(_count_pairs(blocks), "block int, pairs binary, counts binary")
             .groupBy("block").applyInArrow(_add_pairs(min_common), "a long, b long, common long"))
    sizes = movies.select("number", "raters")
    either = (pairs.join(sizes.withColumnsRenamed({"number": "a", "raters": "raters_a"}), "a")
              .join(sizes.withColumnsRenamed({"number": "b", "raters": "raters_b"}), "b")
              .withColumn("similarity", F.col("common") / (F.col("raters_a") + F.col("raters_b") - F.col("common"))))
    ways = F.array(F.struct(F.col("a").alias("movie"), F.col("b").alias("similar")), F.struct(F.col("b").alias("movie"), F.col("a").alias("similar")))
    order = Window.partitionBy("movie").orderBy(F.desc("similarity"), "similar")
    best = (either.select("common", "similarity", F.explode(ways).alias("way")).select("way.*", "common", "similarity")
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k))
    names = movies.select("number", "movie_id")
    return (best.join(names.withColumnRenamed("number", "movie"), "movie")
            .join(names.withColumnsRenamed({"number": "similar", "movie_id": "similar_id"}), "similar")
            .select("movie_id", "position", "similar_id", "common", "similarity"))
