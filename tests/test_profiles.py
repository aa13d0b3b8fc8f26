"""Profile operators: histories, tokens, lookups and recommendation lists (made-up users)."""

from marquee.operators import profiles as U
from marquee.schemas import CATALOG, PROFILE


def _profiles(spark):
    rec = [("10", "old", 1.0, [("1", "Drama")])]
    return spark.createDataFrame([
        ("1", [("10", 4.0), ("10", 3.0)], None),
        ("2", None, rec),
        ("3", [], []),
        ("007", [("x7", None)], None),
    ], PROFILE)


def test_merge_history_keeps_order_and_recommendations(spark):
    ratings = spark.createDataFrame([
        (2, 0, "1", "20", 5.0), (1, 5, "1", "20", 2.0), (1, 3, "9", "99", 0.5), (1, 4, "2", "10", 4.5)],
        "msg_partition int, msg_offset bigint, user_id string, movie_id string, rating double")
    pairs = U.pairs_by_user(ratings, ["msg_partition", "msg_offset"])
    got = {r.user_id: r for r in U.merge_user_history(_profiles(spark), pairs).collect()}
    assert [tuple(e) for e in got["1"].history] == [("10", 4.0), ("10", 3.0), ("20", 2.0), ("20", 5.0)]
    assert [tuple(e) for e in got["2"].history] == [("10", 4.5)]
    assert got["2"].recommendations[0].title == "old"
    assert [tuple(e) for e in got["9"].history] == [("99", 0.5)] and got["9"].recommendations is None
    assert got["3"].history == [] and got["007"].history[0].rating is None


def test_tokens_explode_and_lookup(spark):
    profiles = _profiles(spark)
    tokens = {r.user_id: r.tokens for r in U.history_tokens(profiles).collect()}
    assert tokens == {"1": ["10:4.0", "10:3.0"], "2": [], "3": [], "007": ["x7:null"]}
    rows = {(r.user_id, r.pos): (r.user, r.item) for r in U.explode_history(profiles).collect()}
    assert rows == {("1", 0): (1, 10), ("1", 1): (1, 10), ("007", 0): (7, None)}
    ids = spark.createDataFrame([("1",), ("2",), ("3",), ("7",)], "user_id string")
    got = {r.user_id: (r.found, r.history_size, r.has_recommendations) for r in U.lookup_users(profiles, ids).collect()}
    assert got == {"1": (True, 2, False), "2": (True, 0, True), "3": (True, 0, True), "7": (False, None, None)}


def test_hydrate_and_attach(spark):
    catalog = spark.createDataFrame([
        ("10", "Ten", None, None, None, None, None, None, None, None, 2, 7.0, 3.5, [("1", "Drama")]),
        ("20", "Twenty", None, None, None, None, None, None, None, None, 0, 0.0, 0.0, None)], CATALOG)
    ranked = spark.createDataFrame([("1", 2, "10"), ("1", 1, "20"), ("1", 3, "missing"), ("3", None, None)],
                                   "user_id string, rank int, movie_id string")
    lists = {r.user_id: r.recommendations for r in U.hydrate_recommendations(ranked, catalog).collect()}
    assert [m.movie_id for m in lists["1"]] == ["20", "10"] and lists["3"] == []
    attached = {r.user_id: r for r in U.attach_recommendations(
        _profiles(spark), U.hydrate_recommendations(ranked, catalog)).collect()}
    assert [m.title for m in attached["1"].recommendations] == ["Twenty", "Ten"]
    assert attached["2"].recommendations == [] and attached["007"].recommendations == []
    assert [tuple(e) for e in attached["1"].history] == [("10", 4.0), ("10", 3.0)]
