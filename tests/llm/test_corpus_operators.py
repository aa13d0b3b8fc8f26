"""Corpus operators against brute force, on small rows made up here."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import fingerprints, mixing, nearest_vectors, packing, quality, repeated_passages, similar_documents, token_files, toxicity, url_rules
from marquee.llm.tables import shuffle_width, table
from marquee.llm.token_ids import TextEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string"


def made_up_rows():
    """Texts of random words: copies, near copies, shared passages, nulls, empty and repeated rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 3, 4, 5, 49, 50, 51, 80, 120, 300, 2500)]
    texts += [t.upper() + " more" for t in texts[8:]] + texts[5:9] + [f"{texts[7]} {passage}", f"{passage}\n{texts[3]}  {passage}", f"x {passage}"]
    texts += [None, "", " \n", "a"]
    rows = [(i * 7 % 101, t, None, rng.choice(["a", "b", None]), len(t or ""), "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(docs, none):
    first = {}
    rows = made_up_rows()
    for doc_id, text in sorted((r[0], r[1] or "") for r in rows):
        words = text.split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), doc_id)
    expected = {}
    for doc_id, text, *_ in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 49):
            if first[tuple(words[k:k + 50])] < doc_id:
                gone.update(range(k, k + 50))
        expected[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    got = repeated_passages.remove_repeated_passages(docs)
    assert got.columns == docs.columns
    assert sorted((r["doc_id"], (r["text"] or "").split()) for r in got.collect()) == sorted((r[0], expected[r[0]]) for r in rows)
    assert repeated_passages.remove_repeated_passages(none).count() == 0


@pytest.mark.parametrize("block_ngrams", [100, 8_000_000])
def test_similar_groups_equal_brute_force(docs, block_ngrams):
    rows = {r[0]: (r[1] or "").lower().split() for r in made_up_rows()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in rows.items()}
    group = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = similar_documents.similar_groups(docs, block_ngrams=block_ngrams).collect()
    assert sorted(tuple(r) for r in got) == sorted((r[0], len(sets[r[0]]), group[r[0]]) for r in made_up_rows())


def test_equal_sets_have_equal_hashes_anywhere_in_a_batch():
    rng = random.Random(7)
    texts = [" ".join(str(rng.random()) for _ in range(30)) for _ in range(20)]
    _, _, sets = similar_documents.ngram_sets(pa.array([*texts, *texts]), 5)
    assert sets[:20].tolist() == sets[20:].tolist()
    assert len(set(sets.tolist())) == 20


def test_similar_groups_of_nothing(none):
    assert similar_documents.similar_groups(none).count() == 0


def test_packing_places_every_id_once(docs, none):
    encoder = TextEncoder(tokenizer_json())
    rows = packing.pack_documents(docs, capacity=256).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 256
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 256)
    text = {r[0]: r[1] or "" for r in made_up_rows()}
    for doc_id, start, length, crc in zip(rows.doc_id, rows.start, rows.length, rows.ids_crc32, strict=True):
        ids = np.array([*encoder.tokenizer.encode(text[doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(ids[start:start + length].tobytes()) == crc
    assert packing.pack_documents(none).count() == 0


def test_fullest_combination_equals_brute_force():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        room, sums = rng.randint(1, 60), {0}
        for length, count in counts.items():
            sums = {s + i * length for s in sums for i in range(count + 1)}
        chosen = packing.fullest(counts, room)
        assert all(c <= counts[n] for n, c in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)


def test_token_files_round_trip(spark, docs, tmp_dir):
    token_files.write_token_files(docs, f"{tmp_dir}/ids")
    tokenizer = TextEncoder(tokenizer_json()).tokenizer
    rows = sorted((r[0], r[1] is not None, r[1] or "") for r in made_up_rows())
    expected = [(i, [*tokenizer.encode(t, add_special_tokens=False).ids, 2]) for i, _, t in rows]
    got = token_files.read_token_files(spark, f"{tmp_dir}/ids").orderBy("file", "row").collect()
    assert [(r["doc_id"], r["ids"]) for r in got] == expected
    starts = np.cumsum([0, *(len(ids) for _, ids in expected)]).tolist()
    index = token_files.token_file_index(spark, f"{tmp_dir}/ids").orderBy("start").collect()
    assert [tuple(r) for r in index] == [(i, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for (i, ids), s in zip(expected, starts)]


def test_mix_meets_its_targets(spark, none):
    rows = [(i, ["a", "b", "c", None][i * i % 7 % 4], i % 13) for i in range(2000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(sizes).toPandas()
    assert got.copies.between(0, 3).all()
    mixed = (got["size"] * got.copies).groupby(got.source.fillna("")).sum()
    target = got.groupby(got.source.fillna("")).target.first()
    assert (abs(mixed - target) <= 13).all() and abs(target.sum() - got["size"].sum()) < 1e-6
    assert mixing.mix_sources(none.select("doc_id", "source", none.n_chars.alias("size"))).count() == 0


@pytest.mark.parametrize("largest", [5, 4000])
def test_mix_takes_the_first_places_that_fit(spark, largest):
    """One source has most rows and a small target; with a few very large documents, the budget ends late."""
    rng = random.Random(6)
    rows = [(i, "a" if i < 600 else f"b{i % 19}", rng.choice([1, 2, 3, largest])) for i in range(700)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), seed=7).selectExpr("*", "xxhash64(7, doc_id) turn").collect()
    entries, before, n = [], Counter(), 16 * shuffle_width(spark)
    for r in sorted(got, key=lambda r: ((r["turn"] % 2**64 >> 40) % n, r["turn"] % 2**64 >> 40, r["turn"], r["doc_id"])):
        entries += [((k * r["source_size"] + before[r["source"]] + r["size"]) / r["target"], r["turn"], r["doc_id"], r["size"]) for k in range(3)]
        before[r["source"]] += r["size"]
    room, copies = sum(r[2] for r in rows), Counter()
    for _, _, doc_id, size in sorted(entries):
        room -= size
        if room < 0:
            break
        copies[doc_id] += 1
    assert {r["doc_id"]: r["copies"] for r in got} == {r[0]: copies[r[0]] for r in rows}


def test_late_places_spread_over_many_slots(spark):
    """A source with 50 times the words its target asks for queues nearly all of them after time 6."""
    slots = spark.range(1, 30001).select(mixing.time_slot(F.col("id") / 200, 192).alias("slot"))
    assert slots.groupBy("slot").count().agg(F.max("count")).first()[0] < 300


def test_url_rules_equal_brute_force(spark):
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("a.b.org", "/", "allow"), ("com", "/y/", "block"), ("b.org", "/x/z", "allow"), ("", "/", "block")]
    urls = [None, "", "b.org/x", "HTTP://A.B.org/x/z?q", "http://b.org", "http://xb.org/x", "http://c.b.org/x/z1#t", "http://com/y/", "x://k.com/y", "s://b.org?/x"] * 20
    expected = []
    for i, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.split(r"[/?#]", rest, maxsplit=1)[0]
            path, host = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0], host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        expected.append((i, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 24))
    vectors[:300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_vectors(df, df.where("vec_id % 50 = 0").select("vec_id"), 10).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != query][:10]
        hits += len(set(order) & set(own.vec_id))
        assert np.allclose(own.sort_values("rank").score, scores[own.sort_values("rank").vec_id])
    assert len(got) == 600 and hits >= 540
    assert nearest_vectors.nearest_vectors(df.where("vec_id > 4999"), df, 10).count() == 0


def shared_pieces(a, b):
    """Paragraphs and words of both texts as a share of those of either, repeats counted."""
    a, b = (Counter(x for x in re.split(r"(?<=\n)|(?<=[.!?])(?=\s)", t) if x) + Counter(("word", w) for w in t.split()) for t in (a, b))
    return (a & b).total() / (a | b).total() if a or b else 1


def test_fingerprints_recover_differences(docs, none):
    rows = sorted(((r[0], r[1] or "") for r in made_up_rows()))
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        if sum(r[0] == doc_id for r in rows) == 1:
            assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert got[doc_id]["near_edited"] == pytest.approx(shared_pieces(text, edited))
    assert fingerprints.compare_with_next(none).count() == 0


def test_differing_paragraphs_are_returned(spark):
    """The texts are made up for this test."""
    same = "".join(f"Line {i} stays as it is.\n" for i in range(30))
    pairs = [(f"{same}Old end.", f"New start\n{same}"), ("Twice. Twice. Once.", "Twice. Once."), ("é one.\ntwo", "é one.\n"), (None, "a b"), ("", None), (same, same)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, before string, after string")
    got = df.withColumn("d", fingerprints.version_differences("before", "after")).select("id", "before", "after", "d.*").cache()
    rows = got.orderBy("id").collect()
    assert [(r["removed"], r["added"]) for r in rows] == [
        (["Old end."], ["New start\n"]), ([" Twice."], []), (["two"], []), ([], ["a b"]), ([], []), ([], [])]
    assert [r["likeness"] for r in rows] == pytest.approx([shared_pieces(a or "", b or "") for a, b in pairs])
    stored = got.withColumn("d", fingerprints.fingerprint_differences("fingerprint_before", "fingerprint_after")).select("id", "d.*").orderBy("id").collect()
    for (a, b), r in zip(pairs, stored, strict=True):
        a, b = (set(fingerprints.piece_digests([t or ""])[0].view(np.int64).tolist()) for t in (a, b))
        assert r["complete"] and (set(r["only_before"]), set(r["only_after"])) == (a - b, b - a)
    # A short text's table cannot hold the differences from a long one, and says so.
    short, long = (fingerprints.Tables.of(fingerprints.piece_digests([t]), 1).strings() for t in ("a", same))
    assert not fingerprints.compare_stored(short, long)["complete"][0]


def test_fingerprints_are_shorter_than_their_texts():
    """And still tell which word of a long text was changed.  The texts are made up for this test."""
    rng = random.Random(11)
    texts = [" ".join(f"word{rng.randrange(4000)}" for _ in range(n)) for n in (100, 400, 3000)]
    changed = [t.replace(" ", " new ", 1) for t in texts]
    got = fingerprints.compare_texts(texts, changed)
    assert all(len(f) < len(t) for f, t in zip(got.fingerprint_before, texts, strict=True))
    stored = fingerprints.compare_stored(got.fingerprint_before.tolist(), got.fingerprint_after.tolist())
    assert stored.complete.all() and [len(x) for x in stored.only_after] == [2, 2, 2]


def test_likeness_does_not_jump_with_the_number_of_paragraphs(spark):
    """Documents of 5 to 11 sentences, next to documents of 1 or 20, so that edits change how many there are."""
    rng = random.Random(5)

    def text(n):
        return " ".join(" ".join(f"w{rng.randrange(4000)}" for _ in range(8)) + "." for _ in range(n))

    texts = [text(n) for size in range(5, 12) for n in (size, 1, size, 20)]
    got = fingerprints.compare_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        own, following = texts[r["doc_id"]], texts[(r["doc_id"] + 1) % len(texts)]
        edited = own[:len(own) - len(own) // 2] + following[:len(own) // 2]
        assert r["near_edited"] == pytest.approx(shared_pieces(own, edited)) and r["near_edited"] > r["near_next"]
        assert r["near_next"] == pytest.approx(shared_pieces(own, following))


@pytest.mark.parametrize(("module", "label", "found_of_each"), [(toxicity, "toxic", (0.9, 0.75)), (quality, "quality", (0.8, 0.9))])
def test_held_out_accuracy(spark, data_root, module, label, found_of_each):
    """The share found right of each label, so that a constant answer fails."""
    folder = f"{data_root}/sf0.1"
    scores = {toxicity: toxicity.toxicity_of_documents, quality: quality.quality_of_documents}[module](spark, folder)
    found = scores.where("held_out").join(table(spark, folder, "labels"), "doc_id").toPandas()
    for value, least in enumerate(found_of_each):
        own = found[found[label] == value]
        assert (own.predicted == value).mean() > least


def test_columns_may_have_any_names(spark):
    """Texts and labels are made up for this test."""
    names = ["doc_id", "text", "source", "score", "factors", "_copies", "_id", "_doc", "target", "copies"]
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{words} {i}" if i % 2 else f"word{i} idiot", "s", *["kept"] * 7) for i in range(40)]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(40)], "doc_id long, toxic int")
    for result in (toxicity.drop_toxic(df, labels, F.lit(True)), repeated_passages.remove_repeated_passages(df), mixing.mix_documents(df)):
        assert result.columns == names
        assert {tuple(r)[3:] for r in result.collect()} == {("kept",) * 7}
    assert {r["doc_id"] % 2 for r in toxicity.drop_toxic(df, labels, F.lit(True)).collect()} == {1}


def test_a_source_of_empty_texts_mixes(spark):
    rows = [(i, "a b c" if i % 3 else ("", None, " ")[i % 9 // 3], "words" if i % 3 else "empty") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(df).groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in mixed} == {"words": 20, "empty": 10}


def test_altered_insults_are_found():
    """The insults and texts are made up for this test."""
    rng = random.Random(4)
    plain = [" ".join("".join(rng.choices("abdeghinorstu", k=rng.randint(2, 8))) for _ in range(12)) for _ in range(400)]
    labels = np.arange(400) % 2
    model = toxicity.train([f"{t} {rng.choice(['blockhead', 'nincompoop'])}" if y else t for t, y in zip(plain, labels)], labels)
    import pyarrow as pa
    from types import SimpleNamespace

    texts = ["you blockhead", "b-l-o-c-k-h-e-a-d", "b l o c k h e a d", "blockxhead", "nincom.poop", "", None, plain[0]]
    batch = next(toxicity.score_texts(SimpleNamespace(value=model), [])([pa.RecordBatch.from_pydict({"text": texts})]))
    assert [s >= 0.5 for s in batch.column("score").to_pylist()] == [True] * 5 + [False] * 3
