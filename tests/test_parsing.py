"""Parsing and quarantine of rating and movie rows (made-up rows, odd ones included)."""

import datetime

from marquee.operators.parsing import (
    movie_rejects, parse_movie_lines, parse_rating_lines, rating_rejects, type_ratings, valid_ratings,
)

T0 = datetime.datetime(2024, 10, 1, 12, 0)


def _msgs(spark, values):
    return spark.createDataFrame([(0, i, T0, v) for i, v in enumerate(values)],
                                 "msg_partition int, msg_offset bigint, arrived_at timestamp, value string")


def test_rating_lines(spark):
    values = ["1,10,4.0,1300000000", "1,10,4.0", "1,10,4.0,", "1,10,good,1300000000", "1,10,NaN,1300000000",
              "1,10,4.0,1300000000,extra", ",10,4.0,1", "1,,4.0,1", "553,592,4,5,1729485245", "", None,
              "user,movie,rating,time", " 7,010, 4.5 ,12"]
    msgs = _msgs(spark, values)
    ok = {r.msg_offset: r for r in parse_rating_lines(msgs).collect()}
    assert sorted(ok) == [0, 5, 8, 12]
    assert ok[8].rating == 4.0 and ok[8].rated_at == "5"
    assert (ok[12].user_id, ok[12].movie_id, ok[12].rating, ok[12].rated_at) == (" 7", "010", 4.5, "12")
    rejects = {r.ref: r.reason for r in rating_rejects(
        spark.createDataFrame([], "seq bigint, user_id string, movie_id string, rating string, rated_at string"),
        msgs).collect()}
    assert rejects == {"0:1": "too_short", "0:2": "no_time", "0:3": "bad_rating", "0:4": "bad_rating",
                       "0:6": "no_user", "0:7": "no_movie", "0:9": "too_short", "0:10": "too_short",
                       "0:11": "bad_rating"}


def test_csv_rejects_and_typing(spark):
    rows = spark.createDataFrame([
        (1, "1", "10", "4.0", "1"), (2, None, "10", "4.0", "1"), (3, "1", "", "4.0", "1"),
        (4, "1", "10", "4,5", "1"), (5, "1", "10", " 4.5", ""), (6, "007", "7", "4", "1"),
        (7, "u1", "10", "3", "1"), (8, "1", "10", "-1", "x"),
    ], "seq bigint, user_id string, movie_id string, rating string, rated_at string")
    empty = spark.createDataFrame([], "msg_partition int, msg_offset bigint, arrived_at timestamp, value string")
    got = {r.ref: (r.raw, r.reason) for r in rating_rejects(rows, empty).collect()}
    assert got == {"2": (",10,4.0,1", "no_user"), "3": ("1,,4.0,1", "no_movie"), "4": ("1,10,4,5,1", "bad_rating"),
                   "5": ("1,10, 4.5,", "no_time")}
    assert sorted(r.seq for r in valid_ratings(rows).collect()) == [1, 6, 7, 8]
    typed = {r.seq: (r.user, r.item, r.rating) for r in type_ratings(rows).collect()}
    assert typed[6] == (7, 7, 4.0) and 7 not in typed and typed[5] == (1, 10, 4.5)


def test_movie_lines(spark):
    fields = ["f%d" % i for i in range(24)]
    fields[3] = "[{'id': 18, 'name': 'Drama'}]"
    fields[5] = "42"
    fields[20] = "Title; with semicolon"
    good = ";".join(fields)
    short = ";".join(fields[:20])
    no_id = ";".join(fields[:5] + [""] + fields[6:])
    msgs = _msgs(spark, [good, short, no_id, None])
    parsed = {r.msg_offset: r for r in parse_movie_lines(msgs).collect()}
    assert sorted(parsed) == [0, 2]
    assert parsed[0].movie_id == "42" and parsed[0].title == "Title"
    assert [tuple(g) for g in parsed[0].genres] == [("18", "Drama")]
    film = spark.createDataFrame([(1, "5"), (2, ""), (3, None), (4, " x ")], "seq bigint, movie_id string")
    got = {(r.source, r.ref): r.reason for r in movie_rejects(film, msgs).collect()}
    assert got == {("csv", "2"): "no_id", ("csv", "3"): "no_id", ("stream", "0:1"): "too_short",
                   ("stream", "0:2"): "no_id", ("stream", "0:3"): "too_short"}
