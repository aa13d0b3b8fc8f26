"""The rule ledger against plain counts, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from marquee.llm import quality_rules
from marquee.llm.quality_rules import POLICIES, RULES

SCHEMA = "doc_id long, text string, words string, failures string"


def made_up_rows():
    rng = random.Random(12)
    words = ["w%d" % i for i in range(50)] + ["É", "😀", "A|B", "##", " ", "<x>"]
    texts = [re.sub(" ", lambda m: rng.choice([" ", "  ", "\t", "\n", "\r\n", " \n \n"]), " ".join(rng.choices(words, k=rng.randint(1, 80)))) for _ in range(150)]
    run = "one two three four five"
    texts += [f"{run} six", f"{run} {run}", f"{run} x {run} y {run}", f"a {run}\n\n{run}", "a " * 9, "a " * 5, "a a a a a a", "same line\n" * 8, "SHOUTED TEXT " * 6]
    texts += [None, "", " \t\n\n", "x", "long " * 30_000, " ".join(f"u{i}" for i in range(60_000))]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "a null id", "", "")]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered),
            sum(c.isupper() for c in text))


@pytest.fixture(scope="module")
def ledger(spark):
    return quality_rules.rule_ledger(spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)).cache()


def test_measurements_equal_plain_counts(ledger):
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]
    got = sorted(((r["doc_id"] is None, r["doc_id"], *(r[n] for n in names)) for r in ledger.collect()), key=str)
    assert got == sorted(((i is None, i, *counted(t)) for i, t, *_ in made_up_rows()), key=str)


def test_policies_read_the_ledger_alone(ledger):
    rows = ledger.select("*", quality_rules.passes("base").alias("base"), *(ledger.failures.bitwiseAND(1 << i).cast("boolean").alias(f"_{r}") for i, r in enumerate(RULES))).collect()
    for r in rows:
        assert r["_few_words"] == (r["n_words"] < 10)
        assert r["_repeated_runs"] == (100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert r["base"] == (not r["_few_words"] and not r["_repeated_runs"])


def test_ablation_equals_leaving_each_rule_out(ledger):
    rows = [r["failures"] for r in ledger.select("failures").collect()]
    for policy, rules in POLICIES.items():
        bits = {rule: 1 << list(RULES).index(rule) for rule in rules}
        kept = sum(not f & sum(bits.values()) for f in rows)
        expected = {rule: (sum(bool(f & bit) for f in rows), sum(not f & (sum(bits.values()) - bit) for f in rows) - kept) for rule, bit in bits.items()}
        assert {r["rule"]: (r["failed"], r["only_this"]) for r in quality_rules.ablation(ledger, policy).collect()} == expected


def test_nothing(spark):
    none = quality_rules.rule_ledger(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0
    assert {tuple(r)[1:] for r in quality_rules.ablation(none, "base").collect()} == {(0, 0)}


def test_no_python_runs_in_the_tasks(ledger):
    plan = ledger._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
