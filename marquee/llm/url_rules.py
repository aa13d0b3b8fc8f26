"""Judge page addresses by nested host and path rules with a sorted sweep.

A host is keyed by its labels in reverse order (`www.example.org` becomes
`org.example.www.`), so a host and all its subdomains form one interval of keys
that starts at the host's own key.  Pages and rules are sorted by key together;
a sweep keeps the rules whose interval is open on a stack.  Intervals either nest
or are disjoint, so closing one is popping it.

Pages are dealt to tasks by ranges of (key, page), which splits a host that holds
many pages.  A rule goes to the range where its own key falls; a range also gets
the rules that are already open at its first key.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import shuffle_width, stored, table


class Rule(NamedTuple):
    """`host` with all its subdomains, on paths that start with `path`."""

    host: str
    path: str
    verdict: str


EXAMPLE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

EVENT = ("part", "key", "is_page", "page_id", "host", "path", "rule", "verdict")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def enclosing_keys(key: Column) -> Column:
    """The key and the keys of all hosts above it."""
    labels = F.split(F.regexp_replace(key, r"\.$", ""), r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))


def sweep(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages with the longest open rule that fits, from rows sorted by range, key and kind."""
    part, open_rules = None, []
    for rows in batches:
        out = []
        for at, key, is_page, page, host, path, text, verdict in zip(*(rows[c] for c in EVENT), strict=True):
            if at != part:
                part, open_rules = at, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if not is_page:
                if open_rules and open_rules[-1][0] == key:
                    open_rules[-1][1].append((path, text, verdict))
                else:
                    open_rules.append((key, [(path, text, verdict)]))
                continue
            fits = [(len(rule[1]), len(k), rule) for k, rules in open_rules for rule in rules if path.startswith(rule[0])]
            best = max(fits)[2] if fits else (None, None, None)
            out.append((page, host, path, best[1], best[2]))
        yield pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"], dtype=object)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of `pages` (page_id, url).

    `rules` has host, path and verdict.  A rule fits its host and all subdomains when
    the page's path starts with the rule's path.  The longest rule text wins; of equal
    ones the longer host, then the later text.  A page without a fitting rule has a null
    rule and the default verdict.  Null addresses have an empty host and path.  Rows that
    repeat an id are judged one by one.  Rules with a null or empty host never fit.
    """
    spark = pages.sparkSession
    width = shuffle_width(spark)
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ranged = stored(
        parsed.withColumn("key", host_key(F.col("host"))).repartitionByRange(width, "key", "page_id", "path")
        .withColumn("part", F.spark_partition_id()), "url-ranges")
    # One row per range, so this list has as many entries as there are tasks.
    ranges = ranged.groupBy("part").agg(F.min("key").alias("first")).orderBy("part")
    bounds = [(r["part"], r["first"]) for r in ranges.collect()]
    keyed = (rules.where(F.length("host") > 0).dropDuplicates(["host", "path", "verdict"])
             .select(host_key(F.translate("host", UPPER, LOWER)).alias("key"), F.coalesce("path", F.lit("")).alias("path"), "verdict",
                     F.concat("host", F.coalesce("path", F.lit(""))).alias("rule")))

    def own_range(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts = [first for _, first in bounds]
        for rows in batches:
            place = [bisect_left(firsts, k) - 1 for k in rows["key"]]  # the last range that starts below the key
            yield rows.assign(part=[bounds[i][0] if i >= 0 else -1 for i in place])

    columns = ["key", "path", "verdict", "rule", "part"]
    inside = keyed.mapInPandas(own_range, "key string, path string, verdict string, rule string, part int").where("part >= 0")
    at_start = ranges.select("part", F.explode(enclosing_keys(F.col("first"))).alias("key")).join(keyed, "key")
    placed = inside.select(columns).unionByName(at_start.select(columns)).withColumn("is_page", F.lit(False))
    events = ranged.withColumn("is_page", F.lit(True)).unionByName(placed, allowMissingColumns=True)
    page_id = pages.schema["page_id"].dataType.simpleString()
    judged = (events.repartitionByRange(width, "part").sortWithinPartitions("part", "key", "is_page")
              .mapInPandas(sweep, f"page_id {page_id}, host string, path string, rule string, verdict string"))
    return judged.fillna(default, ["verdict"])


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, winning rule and verdict under the example rules."""
    rules = spark.createDataFrame(list(EXAMPLE_RULES), "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)
