"""Command line entry point for the batch and streaming jobs.

    spark-submit -m marquee.cli MODE [DAY] --input DIR --out DIR [options]

MODE is case-insensitive:

* ``csv``        land bulk movie and rating CSV files and publish their ratings
* ``daily``      run the daily job for DAY (yyyy/MM/dd, default yesterday UTC) on what ``csv``
                 and ``stream`` landed under --out; before anything is landed, on the tables in --input
* ``replay``     replay the daily job from DAY to --last, on the same rows as ``daily``
* ``cycle``      run the daily job for all landed days, with new recommendations before the last one
* ``recommend``  refresh every profile's top 20 for --month (default latest) from the archive and the
                 latest snapshots under --out; before the first daily run, from the tables in --input
* ``stream``     run the streaming ingestion until stopped
* ``rollup``     keep the minute rollup of the event topic under --out until stopped
* ``compact``    merge what ``rollup`` has added since into the months it touches
* ``top``        write the most viewed movies of --interval to --out/top_movies, and all months' to --out/charts
"""

import argparse
import logging
import posixpath
import sys

from pyspark.sql import functions as F

from marquee.operators.rollup import DEFAULT_INTERVALS, monthly_charts
from marquee.plans import backfill, daily, landing, popularity, service
from marquee.plans import recommend as rec
from marquee.plans.streams import topic_stream
from marquee.schemas import CATALOG
from marquee.session import build_session
from marquee.sources import files, snapshots
from marquee.sources.tables import read_table
from marquee.streaming import jobs
from marquee.streaming.sources import message_stream

log = logging.getLogger("marquee")


def _parser():
    p = argparse.ArgumentParser(prog="marquee")
    p.add_argument("mode", type=str.lower, choices=["csv", "daily", "replay", "cycle", "recommend", "stream", "rollup", "compact", "top"])
    p.add_argument("day", nargs="?", help="yyyy/MM/dd; default yesterday (UTC)")
    p.add_argument("--input", required=True, help="folder of the input tables or files")
    p.add_argument("--out", required=True, help="shared folder for landing, state and archive")
    p.add_argument("--movies-csv", help="csv mode: movie file or folder")
    p.add_argument("--ratings-csv", help="csv mode: rating file or folder")
    p.add_argument("--load-id", help="csv mode: name of the load")
    p.add_argument("--last", help="replay mode: last day")
    p.add_argument("--month", help="recommend mode: yyyy-MM")
    p.add_argument("--user-cap", type=int, default=rec.M.USER_CAP,
                   help="recommend mode: the month's ratings train the model for integer user ids below this (default %(default)s)")
    p.add_argument("--sink-format", default="json", help="event sink: json, parquet or kafka")
    p.add_argument("--sink-option", action="append", default=[], metavar="KEY=VALUE",
                   help="event sink option, e.g. kafka.bootstrap.servers=host:9092 or topic=events")
    p.add_argument("--source-format", default="parquet", help="stream mode: parquet (message folder) or kafka")
    p.add_argument("--source-option", action="append", default=[], metavar="KEY=VALUE",
                   help="stream mode: source option, e.g. kafka.bootstrap.servers=host:9092")
    p.add_argument("--movies-topic", default="movies", help="stream mode with kafka: movie topic")
    p.add_argument("--ratings-topic", default="ratings", help="stream mode with kafka: rating topic")
    p.add_argument("--events-topic", default="events", help="rollup mode with kafka: event topic")
    p.add_argument("--interval", action="append", metavar="START/END", help="top mode: UTC interval, may be repeated")
    p.add_argument("--trigger", default="10 seconds", help="stream and rollup mode: micro-batch interval")
    p.add_argument("--once", action="store_true", help="stream and rollup mode: process what is available, then stop")
    return p


def _options(pairs) -> dict:
    return dict(pair.split("=", 1) for pair in pairs)


def main(argv=None):
    args = _parser().parse_args(argv)
    spark = build_session("marquee-" + args.mode)
    out = args.out
    rollup, compacted, rollup_checkpoint = (posixpath.join(out, "rollup", name) for name in ("partials", "months", "checkpoint"))
    if args.mode == "csv":
        day = daily.parse_day_arg(args.day)
        load_id = args.load_id or f"load-{day}"
        tag = [F.lit(day).cast("date").alias("ingest_date"), F.lit(load_id).alias("load_id")]
        films = files.read_movies_csv(spark, args.movies_csv)
        ratings = files.read_ratings_csv(spark, args.ratings_csv)
        films = films.select(F.monotonically_increasing_id().alias("seq"), *tag, *films.columns)
        ratings = ratings.select(F.monotonically_increasing_id().alias("seq"), *tag, *ratings.columns)
        catalog = daily.catalog_as_of(spark, posixpath.join(out, "state"), day, read_table(spark, args.input,
                                                                                          "catalog_state"))
        landing.bulk_load(spark, films, ratings, catalog, posixpath.join(out, "landing"), args.sink_format,
                          _options(args.sink_option))
    elif args.mode == "daily":
        day = daily.parse_day_arg(args.day)
        landed = files.matching_paths(spark, posixpath.join(out, "{landing,stream}"))
        inputs = daily.landed_inputs(spark, out, day) if landed else daily.inputs_from_tables(spark, args.input, day)
        daily.daily_update(spark, day, inputs,
                           posixpath.join(out, "state"), posixpath.join(out, "archive"),
                           read_table(spark, args.input, "catalog_state"), read_table(spark, args.input, "profile_state"))
    elif args.mode == "replay":
        first, last = daily.parse_day_arg(args.day), daily.parse_day_arg(args.last)
        if files.matching_paths(spark, posixpath.join(out, "{landing,stream}")):
            backfill.replay_landed(spark, out, first, last, read_table(spark, args.input, "catalog_state"), read_table(spark, args.input, "profile_state"))
        else:
            backfill.replay_tables(spark, args.input, first, last, posixpath.join(out, "state"), posixpath.join(out, "archive"))
    elif args.mode == "cycle":
        service.run_landed_days(spark, out, read_table(spark, args.input, "catalog_state"), read_table(spark, args.input, "profile_state"),
                                first=args.day, user_cap=args.user_cap)
    elif args.mode == "compact":
        jobs.compact_rollup(spark, rollup, compacted, jobs.finished_batch(spark, rollup_checkpoint))
    elif args.mode == "top":
        popularity.stored_top_movies(spark, rollup, compacted, args.interval or DEFAULT_INTERVALS).write.mode("overwrite").parquet(
            posixpath.join(out, "top_movies"))
        monthly_charts(jobs.read_rollup(spark, rollup, compacted)).write.mode("overwrite").parquet(posixpath.join(out, "charts"))
    elif args.mode == "rollup":
        if args.source_format == "kafka":
            events = message_stream(spark, "kafka", options={**_options(args.source_option), "subscribe": args.events_topic})
        else:
            events = topic_stream(spark, args.input, "event_msgs")
        jobs.run_to_end(jobs.start(events, jobs.rollup_batch(rollup), rollup_checkpoint, args.trigger, args.once))
    elif args.mode == "recommend":
        if snapshots.snapshot_days(spark, posixpath.join(out, "state", "profiles")):
            rec.refresh_live_recommendations(spark, out, month=args.month, user_cap=args.user_cap)
        else:
            rec.refresh_recommendations(spark, args.input, out, month=args.month, user_cap=args.user_cap)
    elif args.mode == "stream":
        catalog_root = posixpath.join(out, "state", "catalog")

        def current_catalog():
            days = snapshots.snapshot_days(spark, catalog_root)
            if not days:
                return read_table(spark, args.input, "catalog_state")
            return snapshots.read_snapshot(spark, catalog_root, days[-1], CATALOG)

        if args.source_format == "kafka":
            source = _options(args.source_option)
            movies = message_stream(spark, "kafka", options={**source, "subscribe": args.movies_topic})
            ratings = message_stream(spark, "kafka", options={**source, "subscribe": args.ratings_topic})
        else:
            movies = topic_stream(spark, args.input, "movie_lines")
            ratings = topic_stream(spark, args.input, "rating_lines")
        queries = jobs.stream_ingest(spark, movies, ratings, posixpath.join(out, "stream"), current_catalog,
                                     sink_format=args.sink_format, sink_options=_options(args.sink_option),
                                     trigger=args.trigger, available_now=args.once)
        for q in queries:
            q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
