"""Landed files: day-partitioned Parquet, the monthly archive and CSV inputs.

Every write overwrites only the partitions it writes (dynamic partition
overwrite), so rerunning a load or a day replaces its rows instead of
adding them again, and other loads and days are never touched.  A
partition that a rerun no longer has is overwritten with no rows.
"""

import logging
import posixpath
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import month_key
from marquee.schemas import MOVIE_FIELDS

log = logging.getLogger(__name__)

LANDING_PARTITIONS = ("ingest_date", "load_id")
ARCHIVE_PARTITIONS = ("month", "ingest_date")
# Read-side stand-in for a quoted empty CSV field, so that it stays '' while
# an unquoted empty field reads as null.  The NUL character never occurs in text.
_QUOTED_EMPTY = "\u0000"


def write_partitions(df: DataFrame, root: str, partitions, fmt: str = "parquet", rebalance: bool = False) -> None:
    """Write `df` under `root`, replacing only the partitions present in `df`.

    With `rebalance`, rows are first grouped by the partition columns with
    Spark's REBALANCE hint, so adaptive execution writes files of the advisory
    size per partition value instead of one small file per task and value.  JSON lines
    repeat their field names, so they are compressed.
    """
    if rebalance:
        df = df.hint("rebalance", *partitions)
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if fmt == "json":
        writer = writer.option("compression", "gzip")
    writer.partitionBy(*partitions).save(root)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, from folder listings alone; none when a parent is absent."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def write_loads(df: DataFrame, root: str, partitions, loads, fmt: str = "parquet") -> None:
    """Write `df` as all that the given loads have under `root`.

    The last partition column is load_id.  Files of these loads that the write did not
    replace belong to partitions the load no longer has; those are overwritten with no rows.
    """
    spark, wanted = df.sparkSession, set(loads)
    pattern = posixpath.join(root, *(f"{p}=*" for p in partitions), "part-*")

    def files_of_loads() -> set[str]:
        return {f for f in matching_paths(spark, pattern)
                if unquote(posixpath.basename(posixpath.dirname(f)).removeprefix("load_id=")) in wanted}

    before = files_of_loads()
    write_partitions(df, root, partitions, fmt)
    for folder in sorted({posixpath.dirname(f) for f in before & files_of_loads()}):
        clear_partition(df.drop(*partitions), folder, fmt)


def clear_partition(like: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Overwrite one partition folder with no rows, in the columns of `like`."""
    like.sparkSession.createDataFrame([], like.schema).write.format(fmt).mode("overwrite").save(folder)


def load_names(rows: DataFrame) -> list[str]:
    """The names of the loads in a landing, a few for each call."""
    return [r["load_id"] for r in rows.select("load_id").distinct().collect()]


def land_by_day(rows: DataFrame, root: str) -> None:
    """Land rows as Parquet partitioned by ingest_date and load_id; a rerun replaces all days of its loads.

    Spark sorts what a task writes by partition, so rows are first dealt into parts of the advisory size.
    """
    write_loads(rows.hint("rebalance", *rows.columns), root, LANDING_PARTITIONS, load_names(rows))


def read_landed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All landed rows under `root` with a fixed schema; an absent root gives no rows."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def scan_day(spark: SparkSession, root: str, day, schema: T.StructType) -> DataFrame:
    """One ingest day of landed rows; a day with nothing landed gives no rows.

    The day is a partition filter, so only that day's folders are listed
    and read.  The missing-day check reads at most one row.
    """
    rows = read_landed(spark, root, schema).where(F.col("ingest_date") == F.lit(day).cast("date"))
    if rows.isEmpty():
        log.warning("no landed rows for day %s under %s", day, root)
    return rows


def archive_month(day_rows: DataFrame, root: str) -> None:
    """Copy landed rows, unfiltered, into the training archive by month and day.

    The month comes from each row's ingest_date, never from the clock.
    """
    write_partitions(day_rows.withColumn("month", month_key("ingest_date")), root, ARCHIVE_PARTITIONS)


def clear_archived_day(day_rows: DataFrame, root: str, day) -> None:
    """Empty the archive of a day that no longer has rows; `day_rows` gives the columns."""
    for folder in matching_paths(day_rows.sparkSession, posixpath.join(root, "month=*", f"ingest_date={day}")):
        clear_partition(day_rows.drop("ingest_date"), folder)


def scan_month(spark: SparkSession, root: str, month: str, schema: T.StructType) -> DataFrame:
    """One month (yyyy-MM) of the archive; an absent month gives no rows."""
    full = T.StructType(list(schema.fields) + [T.StructField("month", T.StringType())])
    return read_landed(spark, root, full).where(F.col("month") == F.lit(month))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated movie file with a header, every column as text.

    Quoted commas, doubled quotes and line breaks inside fields stay intact;
    an unquoted empty field is null and a quoted empty field is ''.
    Multi-line records make each file one split, so large loads should
    arrive as many files.
    """
    df = (spark.read.option("header", "true").option("multiLine", "true")
          .option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("emptyValue", _QUOTED_EMPTY).option("inferSchema", "false")
          .csv(path))
    return _restore_empty(df)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated rating file with a header, every column as text, untrimmed."""
    df = (spark.read.option("header", "true").option("inferSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("emptyValue", _QUOTED_EMPTY)
          .csv(path))
    return _restore_empty(df)


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(c) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write text columns as header CSV that `read_movies_csv` reads back exactly.

    The target folder must not exist yet.
    """
    (df.write.mode("errorifexists").option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


MOVIE_CSV_COLUMNS = MOVIE_FIELDS
