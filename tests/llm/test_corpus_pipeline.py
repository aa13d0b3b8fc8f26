"""All stages over a small corpus, one after the other."""

import corpus_pipeline
from marquee.llm.tables import table


def test_every_stage_works_on_what_the_one_before_kept(spark, sf001):
    docs, kept = table(spark, sf001, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert result.columns == docs.columns
        kept.append((name, result.count(), {r["doc_id"] for r in result.select("doc_id").collect()}))
        assert kept[-1][2] <= {r["doc_id"] for r in docs.select("doc_id").collect()}
        docs = result
    labels = {r["doc_id"]: r["toxic"] for r in table(spark, sf001, "labels").collect()}
    clean, toxic = ({i for i, y in labels.items() if y == value} for value in (0, 1))
    assert len(clean & kept[0][2]) > 0.95 * len(clean) and len(toxic & kept[0][2]) < 0.2 * len(toxic)
    assert kept[1][1] < kept[0][1] and kept[2][1] == kept[1][1]


def test_the_whole_pipeline_packs_what_is_left(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).toPandas()
    assert len(rows) and (rows.groupby("sequence_id").length.sum() <= 2048).all()
