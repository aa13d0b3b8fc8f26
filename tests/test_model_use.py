"""Similar movies with histories in parts, and the choice of the factor model's settings."""

import random
from collections import Counter
from itertools import combinations

from marquee.operators import overlap
from marquee.plans import recommend
from marquee.schemas import PROFILE


def test_long_histories_are_counted_in_parts(spark, monkeypatch):
    rng = random.Random(3)
    movies = [str(i) for i in range(60)] + ["007", "é"]
    users = {f"u{i}": rng.choices(movies, k=rng.randint(1, 12)) for i in range(40)} | {"hot": movies * 2, "none": []}
    rows = [(user, [(m, 1.0) for m in own] + [(None, 2.0)], None) for user, own in users.items()] + [("null", None, None)]
    raters, common = Counter(), Counter()
    for own in users.values():
        raters.update(set(own))
        common.update(combinations(sorted(set(own)), 2))
    wanted = {m: [] for m in raters}
    for (a, b), n in common.items():
        if n >= 2:
            for one, other in ((a, b), (b, a)):
                wanted[one].append((-n / (raters[a] + raters[b] - n), other.encode(), n))
    expected = [(m, i, other.decode(), n, -s) for m, own in wanted.items() for i, (s, other, n) in enumerate(sorted(own)[:5], 1)]
    for part in (7, 1000):
        monkeypatch.setattr(overlap, "PART", part)
        got = overlap.similar_movies(spark.createDataFrame(rows, PROFILE), k=5).collect()
        assert sorted(map(tuple, got)) == sorted(expected)
    assert overlap.similar_movies(spark.createDataFrame([], PROFILE)).isEmpty()


def test_nothing_to_tune_on(spark):
    none = spark.createDataFrame([], "user int, item int, rating double")
    assert {tuple(r)[2:] for r in recommend.tune_recommender(none, none).collect()} == {(0, 0, None, None, False)}
