"""Queries that emit JSON, checked by decoding their output back to the rows they encode."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.plans import catalog
from marquee.schemas import CATALOG_COLUMNS

EVENT = "idMovie string, idUser string, valoration double, timeValoration string, titleMovie string"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _decoded(df, key):
    e = F.from_json("event", EVENT)
    return df.select(*key, e["idMovie"].alias("movie_id"), e["idUser"].alias("user_id"),
                     e["valoration"].alias("rating"), e["titleMovie"].alias("title"),
                     F.json_object_keys("event").alias("keys"))


def test_encode_events_decode_to_enriched_rows(spark, folder):
    key = ["msg_partition", "msg_offset"]
    got = _decoded(catalog.encode_events_query(spark, folder), key)
    assert got.where(F.array_sort("keys") != F.array(*[F.lit(k) for k in sorted(
        ["idMovie", "idUser", "valoration", "timeValoration", "titleMovie"])])).count() == 0
    want = catalog.enrich_titles_query(spark, folder).select(*key, "movie_id", "user_id", "rating", "title")
    _same(got.drop("keys"), want)


def test_document_json_round_trip(spark, folder):
    docs = catalog.document_json_query(spark, folder)
    back = C.read_catalog_documents(docs)
    _same(back, spark.read.parquet(os.path.join(folder, "catalog_state.parquet")).select(*CATALOG_COLUMNS))


def test_hydrate_and_attach_against_brute_force(spark, folder):
    from marquee.plans import profiles as P

    profiles = {r.user_id: r for r in spark.read.parquet(os.path.join(folder, "profile_state.parquet")).collect()}
    movies = {r.movie_id: (r.movie_id, r.title, r.rating_avg, None if r.genres is None else [tuple(g) for g in r.genres])
              for r in spark.read.parquet(os.path.join(folder, "catalog_state.parquet")).collect()}
    want = {u: [movies[m.movie_id] for m in p.recommendations if m.movie_id in movies]
            for u, p in profiles.items() if p.recommendations is not None}

    def plain(recs):
        return [(m.movie_id, m.title, m.rating_avg, None if m.genres is None else [tuple(g) for g in m.genres])
                for m in recs]

    got = {r.user_id: plain(r.recommendations) for r in P.hydrate_recommendations_query(spark, folder).collect()}
    assert got == want
    attached = {r.user_id: r for r in P.attach_recommendations_query(spark, folder).collect()}
    assert set(attached) == set(profiles)
    for u, r in attached.items():
        assert plain(r.recommendations) == want.get(u, [])
        assert r.history == profiles[u].history
