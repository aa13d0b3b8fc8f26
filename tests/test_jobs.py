"""Jobs: landing reruns, archive, missing days, and the replay against day-by-day runs."""

import datetime
import os

from pyspark.sql import functions as F
from marquee.schemas import CATALOG, LANDED_RATINGS
from marquee.sources import files
from marquee.sources.tables import read_table


def test_land_rerun_replaces_its_load(spark, sf0001, tmp_dir):
    rows = read_table(spark, sf0001, "rating_csv")
    root = os.path.join(tmp_dir, "ratings")
    files.land_by_day(rows, root)
    first = rows.agg(F.min("load_id")).first()[0]
    files.land_by_day(rows.where(F.col("load_id") == first), root)
    back = files.read_landed(spark, root, LANDED_RATINGS).select(*rows.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_archive_twice_and_scans(spark, sf0001, tmp_dir):
    rows = read_table(spark, sf0001, "rating_csv").drop("load_id")
    root = os.path.join(tmp_dir, "archive")
    files.archive_month(rows, root)
    day = rows.agg(F.min("ingest_date")).first()[0]
    files.archive_month(rows.where(F.col("ingest_date") == day), root)
    back = spark.read.parquet(root)
    assert back.count() == rows.count()
    assert back.where(F.col("month") != F.date_format("ingest_date", "yyyy-MM")).count() == 0
    schema = LANDED_RATINGS.__class__([f for f in LANDED_RATINGS.fields if f.name != "load_id"])
    assert files.scan_month(spark, root, "1999-01", schema).count() == 0
    assert files.scan_month(spark, os.path.join(tmp_dir, "absent"), "2024-10", schema).count() == 0
    assert files.scan_day(spark, os.path.join(tmp_dir, "absent"), "2024-10-01", LANDED_RATINGS).count() == 0


def test_csv_round_trip(spark, tmp_dir):
    # Made-up movie text with commas, quotes, line breaks and surrounding spaces.
    rows = spark.createDataFrame([("1", 'a, "b"', "x\ny"), ("2", "", None), ("3", " lead ", "ü")],
                                 "seq string, title string, overview string")
    path = os.path.join(tmp_dir, "movies")
    files.write_csv(rows, path)
    back = files.read_movies_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_command_line_stream_once(spark, sf0001, tmp_dir):
    from marquee import cli

    assert cli.main(["stream", "--once", "--input", sf0001, "--out", tmp_dir]) == 0
    landed = spark.read.parquet(os.path.join(tmp_dir, "stream", "ratings"))
    accepted = read_table(spark, sf0001, "rating_lines").count() - spark.read.parquet(
        os.path.join(tmp_dir, "stream", "rejects", "ratings")).count()
    assert landed.count() == accepted
