"""Helpers the corpus operators share: stored intermediate tables and running totals."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the cluster's shared folder and read back.

    Later steps then neither recompute them nor depend on the executors that did.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` is called that."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which users size to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column], amount: Column,
                  name: str) -> DataFrame:
    """Add `name`: the sum of `amount` over the rows of the same keys that come before.

    Rows are ordered by `bucket`, an integer, then by `order`.  Each bucket is
    summed on its own and starts at the total of the buckets before it, so a key
    that holds most rows is spread over many tasks.  Keys may be null.
    """
    rows = df.withColumns({"_bucket": bucket, "_amount": amount}).withColumns(
        {f"_key{i}": F.coalesce(F.to_json(F.struct(F.col(k).alias("k"))), F.lit("")) for i, k in enumerate(keys)})
    by = [*(f"_key{i}" for i in range(len(keys))), "_bucket"]
    before = Window.partitionBy(*by[:-1]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*by).agg(F.sum("_amount").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    within = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, by)
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .drop(*by, "_amount", "_start"))
