"""The raw input tables, one Parquet file or folder each under a base folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table by name: film_csv, movie_lines, rating_csv, rating_lines,
    event_msgs, catalog_state or profile_state.

    Splits come from the file source (row groups and
    spark.sql.files.maxPartitionBytes); filters and column selections
    reach the Parquet scan.
    """
    return spark.read.parquet(table_path(base_dir, name))
