"""Approximate nearest neighbours along several Hilbert curves.

Each curve orders all vectors by the Hilbert key of a random projection, each with
its own rotation and shift.  Vectors that are close in space are often close on a
curve.  A curve is cut into a fixed number of blocks, and a query looks at its own block
and the neighbouring ones.  Each look returns one row with the best finds; the finds of all
curves are merged, and the finalists are ranked by their exact inner product.

What is returned therefore grows with the queries alone.  Comparisons grow with queries times vectors,
as in any search that has to find most neighbours in data without structure; the defaults make slightly
fewer of them than an exact search would, and suit that hardest case, where neighbours are
barely closer than other vectors.  Data with clusters needs far fewer curves, or narrower blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import running_total, stored, table

CURVES = 20
BLOCKS = 64
#: Neighbouring blocks on either side that a query looks at.
REACH = 1
#: Vectors that a task compares queries with; larger blocks are searched in parts.
PART_ROWS = 100_000
#: A curve of few vectors gets fewer blocks, with at least this many in each.
LEAST_ROWS = 100
#: Finalists whose inner product is computed exactly, beyond those asked for.
MARGIN = 10
DIMENSIONS = 8
BITS = 4
SEED = 11


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of integer coordinates below 2**bits."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(axes)):
            high = axes[axis] >> bit & 1
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(high, low, swap)
            axes[axis] ^= swap
    gray = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(gray[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(gray[-1] >> bit & 1, (1 << bit) - 1, 0)
    gray ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in gray:
            key = key << 1 | axis >> bit & 1
    return key


def curve_keys(width: int, mean: np.ndarray, spread: np.ndarray, curves: int, seed: int):
    """A key on every curve for each vector."""
    used = min(DIMENSIONS, width)
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.standard_normal((width, width)))[0][:, :used] for _ in range(curves)]
    shifts = random.random((curves, used)) - 0.5

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.array(batch.column("vector").to_pylist(), float).reshape(-1, width)
            # Projections of standardised coordinates fall within about two units of zero.
            cells = [np.clip(((vectors - mean) / spread @ t + s + 2) / 4 * (1 << BITS), 0, (1 << BITS) - 1) for t, s in zip(turns, shifts, strict=True)]
            found = np.stack([hilbert_keys(c.astype(np.int64), BITS) for c in cells], 1) if len(vectors) else np.empty((0, curves), np.int64)
            unit, lengths = directions(vectors) if len(vectors) else (vectors, np.empty(0))
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "direction": pa.array([v.tobytes() for v in unit], pa.binary()),
                                              "length": lengths, "keys": pa.array(found.tolist(), pa.list_(pa.int64()))})

    return keys


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector in half precision at unit length, and its length, so that no size is out of range."""
    largest = np.abs(vectors).max(1)
    lengths = largest * np.linalg.norm(vectors / largest[:, None], axis=1)
    return (vectors / largest[:, None] / (lengths / largest)[:, None]).astype(np.float16), lengths


def best_in_block(k: int, width: int):
    """One row for each query that looks at a block: its k best vectors there."""

    def unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return rows.column("node").to_numpy(), np.frombuffer(b"".join(rows.column("direction").to_pylist()), np.float16).reshape(-1, width).astype(np.float32)

    def search(rows: pa.Table) -> pa.Table:
        asking = rows.column("is_query")
        (queries, wanted), (nodes, held) = unpacked(rows.filter(asking)), unpacked(rows.filter(pc.invert(asking)))
        lengths = rows.filter(pc.invert(asking)).column("length").to_numpy().astype(np.float64)
        found, scores = [], []
        for at in range(0, len(queries) if len(nodes) else 0, 256):
            score = (wanted[at:at + 256] @ held.T) * lengths
            n = min(k, len(nodes))
            best = np.argpartition(-score, n - 1, axis=1)[:, :n]
            found += list(nodes[best])
            scores += list(np.take_along_axis(score, best, 1))
        return pa.table({"query": pa.array(queries if found else [], pa.int64()), "found": pa.array(found, pa.list_(pa.int64())), "score": pa.array(scores, pa.list_(pa.float64()))})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, curves: int = CURVES, blocks: int = BLOCKS, reach: int = REACH,
                    seed: int = SEED) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: up to k rows of `vectors` for each row of `queries`.

    `vectors` has vec_id and embedding; `queries` has the vec_id of some of its rows.  A score
    is the inner product in double precision.  Ties go to the smaller vec_id.  A query's own
    vec_id is left out.  Vectors that are null, zero, of another length than most, or hold null
    or non-finite components take no part.  Equal vectors are searched as one, and stand for
    their k + 1 smallest ids, which is all that a result can hold of them.
    """
    length = F.size("embedding")
    valid = (vectors.where("vec_id is not null and embedding is not null")
             .select("vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"), length.alias("length"))
             .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)))
    usual = valid.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    if usual is None:
        return spark.createDataFrame([], schema)
    width = usual["length"]
    same = Window.partitionBy("vector").orderBy("vec_id")
    named = valid.where(F.col("length") == width).select(F.col("vec_id").cast("long"), "vector")
    kept = stored(named.dropDuplicates(["vec_id", "vector"]).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1), "vector-ids")
    nodes = stored(kept.groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")), "vectors")
    asked = stored(named.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id")
                   .join(nodes.select("vector", "node"), "vector").select(F.col("vec_id").alias("query_id"), "node"), "queries")
    moments = nodes.select([f(F.col("vector")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    mean, spread = np.array(moments[:width]), np.maximum(np.array(moments[width:]), 1e-12)
    keyed = stored(nodes.select("node", "vector").mapInArrow(curve_keys(width, mean, spread, curves, seed), "node long, direction binary, length double, keys array<long>"), "keys")
    total = nodes.count()
    blocks = max(1, min(blocks, total // LEAST_ROWS))
    ordered = stored(running_total(keyed.select("node", F.posexplode("keys").alias("curve", "key")), ["curve"], F.shiftrightunsigned("key", max(0, DIMENSIONS * BITS - 12)),
                                   [F.col("key"), F.col("node")], F.lit(1), "place")
                     .select("node", "curve", F.floor(F.col("place") * blocks / total).cast("int").alias("block")), "curves")
    parts = -(-total // (blocks * PART_ROWS))
    held = ordered.join(keyed.select("node", "direction", "length"), "node").withColumns({"part": F.pmod(F.xxhash64("node"), F.lit(parts)), "is_query": F.lit(False)})
    looking = (held.join(asked.select("node").distinct(), "node", "left_semi").withColumn("is_query", F.lit(True))
               .withColumn("block", F.explode(F.sequence(F.greatest(F.lit(0), F.col("block") - reach), F.least(F.lit(blocks - 1), F.col("block") + reach))))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    looks = (held.unionByName(looking).groupBy("curve", "block", "part")
             .applyInArrow(best_in_block(k + 1, width), "query long, found array<long>, score array<double>"))
    merged = (looks.select("query", F.explode(F.arrays_zip("found", "score")).alias("f")).groupBy("query", F.col("f.found").alias("node")).agg(F.max("f.score").alias("score"))
              .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))).where(F.col("place") <= k + 1 + MARGIN))
    exact = F.aggregate(F.zip_with("vector", "wanted", lambda a, b: a * b), F.lit(0.0), lambda total, product: total + product)
    found = (merged.select("query", "node").join(nodes.select("node", "vector"), "node")
             .join(nodes.select(F.col("node").alias("query"), F.col("vector").alias("wanted")), "query").select("query", "node", exact.alias("score")))
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))).where(F.col("place") <= k + 1)
    of = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(best.withColumnRenamed("node", "found"), F.col("node") == F.col("query"))
            .join(nodes.select(F.col("node").alias("found"), "ids"), "found")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(of)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbours_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0").select("vec_id"), 20)
