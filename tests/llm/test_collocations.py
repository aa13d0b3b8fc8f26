"""Phrase mining against a count of every phrase, on texts made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm import collocations

SCHEMA = "lang string, text string, phrase string, n int"


def counted(rows, min_count, top, subsumed=80):
    """The same result from dictionaries of all phrases."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        within = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= subsumed * count[p[i:i + n]]}
        found = []
        for p in frequent.keys() - within:
            score, k = min((2_000_000 * frequent[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -frequent[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(8)
    words = ["the", "The", "New", "york", "city", "é", "ÉCOLE", "x-y", "of", " ", "a\x1fb", "it's"]
    texts = [" ".join(rng.choices(words, weights=range(12, 0, -1), k=rng.randint(1, 60))) for _ in range(300)]
    texts = [re.sub(" ", lambda m: rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ! "]), t) for t in texts]
    rows = [(rng.choice(["en", "en", "fr", None, ""]), t, "clash", 1) for t in texts]
    # Phrases that only occur within a longer one, and ties between phrases and cuts.
    rows += [("en", "once upon a time", "", 0), ("fr", "p q p q", "", 0), ("fr", "r s r s", "", 0)] * 9
    return [*rows, ("en", None, None, None), ("xx", "", "", 0), ("yy", " .\n", "", 0), ("zz", "one", "", 0)]


@pytest.mark.parametrize(("min_count", "top"), [(1, 100_000), (5, 100_000), (9, 7)])
def test_equals_a_count_of_every_phrase(spark, monkeypatch, min_count, top):
    rows = made_up_texts()
    # Small limits, so that texts are cut into chunks and tasks pass stripes on several times.
    monkeypatch.setattr(collocations, "GATHERED_ENTRIES", 300)
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count, top)
    assert sorted(tuple(r) for r in got.collect()) == counted(rows, min_count, top)


def test_a_piece_longer_than_a_chunk_stays_whole(spark):
    text = " ".join(["left right"] * 250_000) + ". end"
    got = collocations.collocations(spark.createDataFrame([("en", text, "", 0), ("en", "left. right", "", 0)], SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == counted([("en", text), ("en", "left. right")], 30, 2000)


def test_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_beyond_64_bits_are_exact(spark):
    score = spark.sql("select (2000000BD * a) div (a + a + 1) s from values (9000000000000001) t(a)").first()[0]
    assert score == 2_000_000 * 9_000_000_000_000_001 // 18_000_000_000_000_003
