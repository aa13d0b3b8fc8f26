"""Current ratings and retention on hand-made rows."""

import os

from marquee.operators import current_ratings as C
from marquee.operators.retention import user_retention

FILES = "seq long, user_id string, movie_id string, rating string, rated_at string"
MESSAGES = "msg_partition int, msg_offset long, value string"

FILE_ROWS = [
    (1, "u", "m", "2", "100"), (2, "u", "m", "3", "100.0"), (3, "u", "m", "1", "99.5"),
    (4, "u", "n", "4", "9"), (5, "u", "n", "5", "10"), (6, "v", "m", "4", "0100"), (7, "v", "m", "x", "200"),
    (8, "v", "m", "5", "100000000000"), (9, "v", "m", "5", "-1"), (10, None, "m", "5", "1"), (4, "u", "n", "4", "9"),
]
MESSAGE_ROWS = [(0, 7, "u,m,4,100"), (1, 2, "u,m,5,100.00,more"), (1, 1, "u,m,1,100"), (0, 8, "v,m,3,100.000001"), (0, 9, None), (0, 10, "v,m,3")]
WANTED = {("u", "m", 5.0, "100.00", 2), ("u", "n", 5.0, "10", 2), ("v", "m", 3.0, "100.000001", 2)}


def found(spark, store):
    return {tuple(r) for r in C.current_ratings(spark, store).collect()}


def test_latest_rating_wins_however_batches_are_split(spark, tmp_dir):
    files, messages = spark.createDataFrame(FILE_ROWS, FILES), spark.createDataFrame(MESSAGE_ROWS, MESSAGES)
    one, many = os.path.join(tmp_dir, "one"), os.path.join(tmp_dir, "many")
    C.add_ratings(C.file_ratings(files).unionByName(C.message_ratings(messages)), one, "all")
    assert found(spark, one) == WANTED
    C.add_ratings(C.message_ratings(messages), many, "m")
    for i in range(3):
        C.add_ratings(C.file_ratings(files.where(f"seq % 3 = {i}")), many, f"f{i}")
    C.add_ratings(C.file_ratings(files), many, "again")
    assert found(spark, many) == WANTED
    C.merge_batches(spark, many, os.path.join(tmp_dir, "merged"))
    assert found(spark, os.path.join(tmp_dir, "merged")) == WANTED
    means = {tuple(r) for r in C.movie_means(C.current_ratings(spark, one)).collect()}
    assert means == {("m", 2, 4.0), ("n", 1, 5.0)}


def test_store_of_an_empty_batch(spark, tmp_dir):
    C.add_ratings(C.file_ratings(spark.createDataFrame([], FILES)), tmp_dir, "none")
    assert found(spark, tmp_dir) == set()


def test_retention_by_month_of_first_rating(spark):
    # 2000-01-31 23:59:59, 2000-02-01, 2001-01-01 in UTC, and times out of range.
    rows = [("a", "949363199"), ("a", "949363200"), ("a", "949363200.5"), ("b", "949363199.9"), ("b", "978307200"), ("c", "949363200"),
            ("c", "99999999.9999999"), ("d", "100000000000"), ("d", "1e9"), ("d", None)]
    got = {tuple(r) for r in user_retention(spark.createDataFrame(rows, "user_id string, rated_at string")).collect()}
    assert got == {("2000-01", 0, 2, 2, 1.0), ("2000-01", 1, 2, 1, 0.5), ("2000-01", 12, 2, 1, 0.5), ("2000-02", 0, 1, 1, 1.0)}
