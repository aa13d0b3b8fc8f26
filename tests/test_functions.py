"""Column functions on small rows built here, odd values included."""

import datetime

from pyspark.sql import functions as F

from marquee.functions import (
    day_key, decode_event, epoch_seconds_ts, finite_number, floor_hour, floor_minute, is_json_object,
    month_key, plain_int, utc_date,
)


def _one(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_plain_int(spark):
    got = _one(spark, ["7", "007", "+7", "-7", " 7", "7 ", "u1", "", None, "2147483647", "2147483648", "1.0"], plain_int)
    assert got == [7, 7, 7, -7, None, None, None, None, None, 2147483647, None, None]


def test_finite_number(spark):
    got = _one(spark, ["4.5", " 4.5", "4", "-1", "10", "NaN", "Infinity", "4,5", "good", "", None, ".5", "1e3"],
               finite_number)
    assert got == [4.5, 4.5, 4.0, -1.0, 10.0, None, None, None, None, None, None, 0.5, None]


def test_epoch_seconds(spark):
    got = _one(spark, ["1204455600", "1204455600.25", "", None, " 1204455600", "-5", "1e9", "2024-10-02",
                       "99999999999", "100000000000", "1199145600000"], epoch_seconds_ts)
    assert got[0] == datetime.datetime(2008, 3, 2, 11, 0, 0)
    assert got[1] == datetime.datetime(2008, 3, 2, 11, 0, 0, 250000)
    assert got[2:8] == [None] * 6
    assert got[8] is not None
    assert got[9] is None and got[10] is None


def test_floors_and_keys(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 12, 31, 23, 59, 59, 999999),)], "ts timestamp")
    r = df.select(floor_minute("ts").alias("m"), floor_hour("ts").alias("h"), utc_date("ts").alias("d")).first()
    assert r.m == datetime.datetime(2024, 12, 31, 23, 59)
    assert r.h == datetime.datetime(2024, 12, 31, 23, 0)
    assert r.d == datetime.date(2024, 12, 31)
    days = spark.createDataFrame([(datetime.date(2024, 10, 1),), (datetime.date(2025, 1, 1),)], "d date")
    got = days.select(day_key("d"), day_key(F.date_sub("d", 1)), month_key("d")).collect()
    assert [tuple(r) for r in got] == [("2024/10/01", "2024/09/30", "2024-10"), ("2025/01/01", "2024/12/31", "2025-01")]


def test_decode_event(spark):
    values = ['{"idMovie":"10","idUser":"1","valoration":4.0,"timeValoration":"1204455600","titleMovie":"T"}',
              '{"idMovie":"10","idUser":"1","valoration":"4.0","timeValoration":"1204455600"}',
              '{"idMovie":"10","id', "[1]", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(is_json_object("v").alias("ok"), decode_event("v").alias("e")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False]
    assert rows[0].e.valoration == 4.0 and rows[0].e.titleMovie == "T"
    assert rows[1].e.valoration is None and rows[1].e.idMovie == "10" and rows[1].e.titleMovie is None


def test_decode_events_strict_strings(spark):
    from marquee.operators.events import decode_events

    msgs = spark.createDataFrame([
        (0, 0, '{"idMovie":"11","idUser":"1","valoration":4.0,"timeValoration":"1204455600","titleMovie":"T"}'),
        (0, 1, '{"idMovie":11,"idUser": "1","valoration":"4","timeValoration":1204455600,"titleMovie":null}')],
        "msg_partition int, msg_offset bigint, value string")
    rows = {r.msg_offset: r for r in decode_events(msgs, strict_strings=True).collect()}
    assert (rows[0].movie_id, rows[0].user_id, rows[0].rating, rows[0].rated_at) == ("11", "1", 4.0, "1204455600")
    assert (rows[1].movie_id, rows[1].user_id, rows[1].rating, rows[1].rated_at, rows[1].title) == (
        None, "1", None, None, None)
