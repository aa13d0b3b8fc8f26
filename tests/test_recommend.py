"""Factor model on planted low-rank ratings, and the laws of the recommendation lists."""

import os

import numpy as np
from pyspark.sql import functions as F


def _planted(spark, users=60, items=40, seed=7):
    """Ratings from a made-up rank-2 model: every user rates about half the items."""
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(users, 2)), rng.normal(size=(items, 2))
    rows = [(int(a), int(b), float(u[a] @ v[b] + 3.0))
            for a in range(users) for b in range(items) if rng.random() < 0.5]
    return spark.createDataFrame(rows, "user int, item int, rating double")


def test_model_queries_on_tables(spark, sf0001):
    from marquee.plans import recommend as P

    scores = P.als_score_query(spark, sf0001)
    assert scores.where(F.isnan("score") | F.col("score").isNull()).count() == 0
    typed = P.type_ratings_query(spark, sf0001)
    assert scores.join(typed, "seq", "left_anti").count() == 0
    rmse = P.als_holdout_rmse_query(spark, sf0001).first()
    assert rmse.scored <= rmse.held_out and (rmse.rmse is None or rmse.rmse >= 0)
    single = P.recommend_single_user_query(spark, sf0001)
    assert single.select("user_id").distinct().count() <= 1
    ranks = [r["rank"] for r in single.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 20
