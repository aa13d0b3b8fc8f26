"""Judge texts by simple rules, kept apart from the policies that use them.

Every rule is evaluated once for each document.  The ledger that results holds what was
measured and one bit for each rule the document fails.  A policy is a named set of rules;
it only looks at those bits, so older and newer policies can be applied, compared and taken
apart without reading a text again.

All of this runs as Spark SQL expressions within one row: no document is shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import table

SEPARATORS = r"[\x20\x09-\x0D]+"
#: Words in each of the runs that are looked for again in the same text.
RUN = 5

#: When a document fails a rule.  A rule's bit is its place here; new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_runs": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
}
#: Rules of each policy.  A published policy never changes; a new one gets a new name.
POLICIES = {
    "base": ["few_words", "repeated_runs"],
    "strict-1": ["few_words", "repeated_runs", "many_symbols", "repeated_lines", "odd_word_length", "shouting"],
    # Refrains and templates repeat lines in good texts too, so those are left to deduplication.
    "prose-1": ["few_words", "repeated_runs", "many_symbols", "odd_word_length", "shouting"],
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def words_in_repeated_runs(runs: Column) -> Column:
    """How many words lie in runs that a text has more than once; `runs` is what `sorted_runs` gives."""
    again = F.filter(runs, lambda run, i: F.coalesce(F.get(runs, i - 1)["run"] == run["run"], F.lit(False)) |
                     F.coalesce(F.get(runs, i + 1)["run"] == run["run"], F.lit(False)))
    ends = F.sort_array(F.transform(again, lambda run: run["place"] + RUN))
    # Each run covers the words since the end of the run before, all of its own at most.
    covered = F.aggregate(ends, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                          lambda done, end: F.struct(end.alias("end"), (done["n"] + F.least(F.lit(RUN), end - done["end"])).alias("n")))
    return F.coalesce(covered["n"], F.lit(0))


def sorted_runs(words: Column) -> Column:
    """All runs of a text's words with their places, equal runs side by side."""
    return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - RUN), lambda i: F.struct(
        F.array_join(F.slice(words, i + 1, RUN), " ").alias("run"), i.alias("place"))))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and what the rules need to know about its whole text.

    n_words; word_chars, the code points in words; n_symbols, characters of `#*$%&|<>`; n_lines and
    n_dup_lines, lines that have a word, and those equal to an earlier line; n_repeat_words, words in
    five-word runs that the text has at least twice, the first included; n_capitals, upper-case letters.

    A null text counts as empty and measures 0 throughout.  Rows that repeat an id are measured one by
    one, an empty table gives none, and columns other than doc_id and text are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SEPARATORS), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # Equal runs have equal hashes: only texts where a hash recurs need their runs compared.
    codes = split.withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))
    hashes = F.when(F.size("words") > RUN, F.transform(F.sequence(F.lit(0), F.size("words") - RUN), lambda i: F.xxhash64(
        *(F.get(F.col("codes"), i + k) for k in range(RUN)))))
    hashed = codes.withColumn("hashes", hashes)
    runs = hashed.withColumn("runs", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), sorted_runs(F.col("words"))))
    return runs.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        words_in_repeated_runs(F.col("runs")).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each document, and `failures`, which has a bit for each rule it fails."""
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str, failures: str = "failures") -> Column:
    """True for documents of a ledger that fail no rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule does in a policy: rule, failed, and only_this, the documents it alone rejects.

    Leaving a rule out of the policy would keep the documents under `only_this`.  Documents are
    counted by their failures first, so the rules are compared over a few rows, however many
    documents there are.  An empty ledger gives a row of zeros for each rule.
    """
    mask = F.lit(policy_mask(policy))
    counts = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failures")).agg(F.count(F.lit(1)).alias("n"))
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit")) for rule in POLICIES[policy]]
    sums = counts.agg(*(F.struct(
        F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(rule["bit"]) != 0, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("failures") == rule["bit"], F.col("n"))), F.lit(0)).alias("only_this")).alias(name)
        for rule, name in zip(rules, POLICIES[policy], strict=True)))
    return sums.select(F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), f"{r}.failed", f"{r}.only_this") for r in POLICIES[policy]))).alias("r")).select("r.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents, and what the base and the current policy make of it."""
    ledger = rule_ledger(table(spark, folder, "documents"))
    return ledger.withColumns({"base_failed": ~passes("base"), "kept": passes("prose-1")})
