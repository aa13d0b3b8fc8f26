"""Whiten vectors with an exact covariance, counted from bit planes.

Components become fixed-point integers, shifted so that each dimension starts at 0.  Bit b of
one dimension over many rows is a bit plane, packed 64 rows to a machine word.  A sum of
products of two dimensions is then

    sum over planes a and b of  2**(a + b) * (rows with both bits set),

and that number of rows is the population count of the two planes' AND.  All sums stay whole
numbers, so the covariance is centred without rounding, and the same on every run, however
rows are dealt to tasks.  Only the eigenvectors and the projection are floating point.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import stored, table

SCALE = 64
COMPONENTS = 32
#: Fixed-point numbers are kept within this many bits and a sign.
BITS = 61
CHUNK_ROWS = 1 << 14
#: Share of the total variance below which a direction counts as having none.
NO_VARIANCE = 1e-13

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column whose lists all have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def row_chunks(batches: Iterable[pa.RecordBatch], name: str, width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        rows = matrix(batch.column(name), width)
        for at in range(0, len(rows), CHUNK_ROWS):
            yield rows[at:at + CHUNK_ROWS]


def bit_planes(rows: np.ndarray, planes: int) -> np.ndarray:
    """Plane b of column i over all rows as 64-bit words, at place i * planes + b; rows beyond the last count as 0."""
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.int64)
    padded[:len(rows)] = rows
    bits = (padded.T[:, None, :] >> np.arange(planes)[None, :, None] & 1).astype(bool)
    return np.ascontiguousarray(np.packbits(bits, axis=2).reshape(rows.shape[1] * planes, -1)).view(np.uint64)


def plane_counts(low: np.ndarray, planes: int):
    """For each pair of dimensions and each power of two: how often it occurs in the sum of their products.

    The dimension after the last is 1 in every row, so its products are sums, and its square is the number of rows.
    """
    width = len(low) + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((width * planes, width * planes), np.int64)
        for rows in row_chunks(batches, "x", len(low)):
            words = bit_planes(np.concatenate([rows - low, np.ones((len(rows), 1), np.int64)], 1), planes)
            for i, plane in enumerate(words):
                both[i, i:] += np.bitwise_count(plane & words[i:]).sum(1, dtype=np.int64)
        one, other = np.nonzero(both)
        pair = (one // planes * width + other // planes) * 2 * planes + one % planes + other % planes
        found, place = np.unique(pair, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, place, both[one, other])
        # Planes of one dimension meet in both orders; only one of them was counted.
        mirrored = (one // planes == other // planes) & (one != other)
        np.add.at(total, place[mirrored], both[one, other][mirrored])
        yield pa.RecordBatch.from_pydict({"pair": found // (2 * planes), "power": found % (2 * planes), "n": total})

    return count


def dimension_limits(width: int):
    def limits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_chunks(batches, "x", width):
            yield pa.RecordBatch.from_pydict({"dimension": np.arange(width), "low": rows.min(0), "high": rows.max(0)})

    return limits


def exact_products(points: DataFrame, width: int) -> tuple[np.ndarray, int, list[int], list[list[int]]]:
    """The lowest value of each dimension, and over all rows less those: their number, sums, and sums of products.

    The driver receives a row for each pair of dimensions and power of two, whatever the number of vectors.
    """
    ends = points.mapInArrow(dimension_limits(width), "dimension long, low long, high long").groupBy("dimension").agg(F.min("low"), F.max("high"))
    limits = np.array([r[1:] for r in sorted(ends.collect())])
    low = limits[:, 0]
    planes = max(1, int((limits[:, 1] - low).max()).bit_length())
    sums = [[0] * (width + 1) for _ in range(width + 1)]
    counts = points.mapInArrow(plane_counts(low, planes), "pair long, power long, n long").groupBy("pair", "power").agg(F.sum("n"))
    for pair, power, n in counts.collect():
        sums[pair // (width + 1)][pair % (width + 1)] += n << power
    return low, sums[width][width], [row[width] for row in sums[:width]], [row[:width] for row in sums[:width]]


def covariance(n: int, sums: list[int], products: list[list[int]]) -> np.ndarray:
    """Covariance with divisor n, centred in whole numbers and rounded once, from the upper triangle of products."""
    width = len(sums)
    upper = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            upper[i, j] = (n * products[i][j] - sums[i] * sums[j]) / (n * n)
    return upper + np.triu(upper, 1).T


def project(low: np.ndarray, n: int, sums: list[int], directions: np.ndarray):
    """Each row's squared distance from the mean, times n squared, and its place along the directions."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("x"), len(low)) - low
            # Whole numbers of any size where 64 bits might not hold the squares.
            exact = np.int64 if len(low) * (n * int(rows.max(initial=0)) + max(sums)) ** 2 < 1 << 63 else object
            centred = rows.astype(exact) * n - np.array(sums, exact)
            deviation = [int(v) if v < 1 << 63 else None for v in (centred * centred).sum(1)]
            whitened = (centred / n).astype(float) @ directions
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation, pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))],
                                             ["vec_id", "deviation", "whitened"])

    return run


def product_sums(mean: np.ndarray):
    """Sums of products of the components, each less its mean."""
    width = len(mean)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for rows in row_chunks(batches, "whitened", width):
            total += (rows - mean).T @ (rows - mean)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(width * width), "sum": total.ravel()})

    return run


def identity_error(rows: DataFrame, n: int, width: int) -> float:
    """The largest absolute difference between the covariance of `whitened` and the identity."""
    mean = np.array(rows.select([F.avg(F.col("whitened")[i]) for i in range(width)]).first())
    sums = rows.select("whitened").mapInArrow(product_sums(mean), "pair long, sum double").groupBy("pair").agg(F.sum("sum")).collect()
    return float(np.abs(np.array([s for _, s in sorted(sums)]).reshape(width, width) / n - np.eye(width)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per vector and component, the components numbered from 1 by falling variance.

    Takes vec_id and embedding.  A component value c counts as floor(scale * c).  `whitened` is the
    vector less the mean, along the component, in units of its standard deviation; `explained` is the component's
    share of all variance; `deviation` is the exact squared distance from the mean times n squared,
    null beyond 64 bits; `n` is the number of vectors used; `identity_error` is how far the covariance of the
    result is from the identity.

    Vectors that are null, empty, of another length than most, or hold null or non-finite values take no part
    and get no row.  Equal vectors and repeated ids all count.  Directions without variance are
    left out, so fewer vectors than dimensions, or equal ones only, give fewer components or none.
    Values beyond 2**61 / scale count as that.  An empty table gives an empty table.
    """
    spark, edge = vectors.sparkSession, float(1 << BITS)
    valid = (vectors.where("embedding is not null").select(F.col("vec_id").cast("long"), F.transform("embedding", lambda c: c.cast("double")).alias("c"))
             .where(F.forall("c", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))))
    usual = valid.where(F.size("c") > 0).groupBy(F.size("c").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], SCHEMA)
    width = usual["width"]
    points = stored(valid.where(F.size("c") == width).select("vec_id", F.transform("c", lambda c: F.floor(
        F.greatest(F.lit(-edge), F.least(F.lit(edge), c * scale))).cast("long")).alias("x")), "fixed-point")
    low, n, sums, products = exact_products(points.select("x"), width)
    spread = covariance(n, sums, products)
    values, directions = np.linalg.eigh(spread)
    kept = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NO_VARIANCE * max(np.trace(spread), 0)]
    if not kept:
        return spark.createDataFrame([], SCHEMA)
    rows = stored(points.mapInArrow(project(low, n, sums, directions[:, kept] / np.sqrt(values[kept])), "vec_id long, deviation long, whitened array<double>"), "whitened")
    explained = F.array(*(F.lit(float(values[i] / np.trace(spread))) for i in kept))
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(rows, n, len(kept))).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the 32 directions in which they vary most."""
    return whiten(table(spark, folder, "embeddings"))
