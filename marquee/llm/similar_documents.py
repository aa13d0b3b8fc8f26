"""Link documents whose sets of word n-grams overlap by a Jaccard threshold.

The overlaps are a product of the sparse document by n-gram matrix with its transpose.
It is computed in blocks, and size bounds keep most documents and pairs out of it:

1. Equal sets count as one set from here on.
2. A set can only reach the threshold with another if that share of its own n-grams
   occurs in other sets.  Counting those needs only hashes, exchanged in packed form.
3. Sets that pass are ordered from their rarest n-gram.  Two similar sets must share one
   of the first (1 - threshold) of them, so sets that share none lie in different blocks.
4. Each block multiplies its rows, counts overlaps and keeps links at the threshold.
   Once rows are connected, their further links cannot change a group and are skipped.

A block above `BLOCK_NGRAMS` is cut into parts.  Each part first links to the block's
first set; only sets that this leaves outside are compared with all other parts.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected
from marquee.llm.hash_blocks import block_bounds, by_group, joined, packed_rows, runs, slices
from marquee.llm.tables import shuffle_width, stored, table
from marquee.llm.words import mix, whole_windows, window_hashes, word_hashes

NGRAM_WORDS = 5
PERCENT = 75
BLOCK_NGRAMS = 8_000_000
#: Rows of a table of ids that may be sent whole to every executor.
BROADCAST_ROWS = 1_000_000


def ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in ascending order, the n + 1 places where they start, and a hash of each set.

    A text with fewer than `width` words has its whole word sequence as its only n-gram.
    """
    words, starts = word_hashes(texts, lower=True)
    counts = np.diff(starts)
    first, owner = whole_windows(starts, width)
    grams = window_hashes(words, width)[first]
    for k in range(1, width):
        short = np.flatnonzero(counts == k)
        if len(short):
            grams = np.concatenate([grams, window_hashes(words, k)[starts[short]]])
            owner = np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    grams, owner = grams[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        grams[a:b].sort()
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])]) if len(grams) else np.empty(0, bool)
    grams, owner = grams[new], owner[new]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams), out=sums[1:])
    return grams, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def pack(grams: np.ndarray, bounds: np.ndarray, sets: np.ndarray, blocks: int) -> pa.RecordBatch:
    """One row per block with the lower halves of its n-grams, for sets given as in `ngram_sets`."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order, edges = block_bounds(grams, blocks)
    out = []
    for block in np.flatnonzero(np.diff(edges)):
        at = order[edges[block]:edges[block + 1]]
        new = runs(owner[at])
        docs = owner[at][new]
        out.append((block, sets[docs].tobytes(), sizes[docs].astype(np.uint32).tobytes(),
                    np.diff(new, append=len(at)).astype(np.uint32).tobytes(), grams[at].astype(np.uint32).tobytes()))
    columns = zip(*out, strict=True) if out else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
                                      ["block", "sets", "sizes", "counts", "grams"])


PACKED = "block int, sets binary, sizes binary, counts binary, grams binary"


def pack_texts(width: int, blocks: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            grams, bounds, sets = ngram_sets(part.column("text"), width)
            _, once = np.unique(sets, return_index=True)
            keep = np.zeros(len(sets), bool)
            keep[once] = True
            sizes = np.diff(bounds)
            yield pack(grams[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]), sets[keep], blocks)

    return run


def frequencies(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """For each n-gram of a block the number of sets that have it; with the sets, sizes and counts, equal sets once."""
    sets, sizes, counts = joined(rows["sets"], np.int64), joined(rows["sizes"], np.uint32), joined(rows["counts"], np.uint32)
    grams = joined(rows["grams"], np.uint32)
    _, once = np.unique(sets, return_index=True)
    keep = np.zeros(len(sets), bool)
    keep[once] = True
    grams = grams[np.repeat(keep, counts)]
    sets, sizes, counts = sets[keep], sizes[keep], counts[keep]
    order = np.argsort(grams)
    new = runs(grams[order])
    found = np.diff(new, append=len(order))
    frequency = np.empty(len(grams), np.uint32)
    frequency[order] = np.repeat(found, found)
    return sets, sizes, counts, frequency


def shared_ngrams(groups: int):
    """How many of each set's n-grams in a block occur in other sets."""

    def count(rows: pa.Table) -> pa.Table:
        sets, sizes, counts, frequency = frequencies(rows)
        shared = np.add.reduceat(frequency > 1, np.cumsum(counts, dtype=np.int64) - counts, dtype=np.uint32)
        some = shared > 0
        sets, sizes, shared = sets[some], sizes[some], shared[some]
        order, found, bounds = by_group(sets, groups)
        return packed_rows(found, bounds, sets=sets[order], sizes=sizes[order], shared=shared[order])

    return count


def sets_that_may_link(percent: int):
    """The sets of a group of which enough n-grams occur in other sets."""

    def choose(rows: pa.Table) -> pa.Table:
        sets, first, which = np.unique(joined(rows["sets"], np.int64), return_index=True, return_inverse=True)
        shared = np.bincount(which, joined(rows["shared"], np.uint32), len(sets))
        return pa.table({"set_id": sets[100 * shared >= percent * joined(rows["sizes"], np.uint32)[first].astype(np.int64)]})

    return choose


def rarity(groups: int):
    """A byte for each n-gram of each set in a block: 0 if no other set has it, else larger the more sets do."""

    def rate(rows: pa.Table) -> pa.Table:
        sets, _, counts, frequency = frequencies(rows)
        level = np.minimum(np.ceil(8 * np.log2(frequency)), 255).astype(np.uint8)
        order, found, bounds = by_group(sets, groups)
        ends = np.cumsum(counts, dtype=np.int64)
        sizes = counts[order].astype(np.int64)
        moved = np.repeat((ends - counts)[order] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        table = packed_rows(found, bounds, sets=sets[order], counts=counts[order])
        edges = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        return table.append_column("levels", packed_rows(found, edges, levels=level[moved])["levels"]).append_column(
            "block", pa.array(np.full(len(found), rows["block"][0].as_py(), np.int32)))

    return rate


def describe_sets(width: int):
    """Every row's id with its set, the set's size and its n-grams."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            grams, bounds, sets = ngram_sets(part.column("text"), width)
            data = grams.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sets), pa.array(np.diff(bounds)), pa.array([data[8 * a:8 * b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["doc_id", "set_id", "size", "grams"])

    return run


def pack_sets(blocks: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            rows = part.column("grams").to_pylist()
            yield pack(np.frombuffer(b"".join(rows), np.uint64), np.cumsum([0, *(len(r) // 8 for r in rows)]), part.column("set_id").to_numpy(), blocks)

    return run


def rarest_ngrams(blocks: int, percent: int):
    """The n-grams of which two similar sets must share one, without those that only one set has."""

    def choose(sets: pa.Table, rated: pa.Table) -> pa.Table:
        levels: dict[int, list[bytes]] = {}
        for row in rated.sort_by("block").to_pylist():
            ends = np.cumsum(np.frombuffer(row["counts"], np.uint32), dtype=np.int64).tolist()
            for set_id, a, b in zip(np.frombuffer(row["sets"], np.int64).tolist(), [0, *ends], ends):
                levels.setdefault(set_id, []).append(row["levels"][a:b])
        out, owner = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for set_id, data in zip(sets["set_id"].to_pylist(), sets["grams"].to_pylist(), strict=True):
            grams = np.frombuffer(data, np.uint64)
            order, _ = block_bounds(grams, blocks)
            level = np.empty(len(grams), np.uint8)
            level[order] = np.frombuffer(b"".join(levels[set_id]), np.uint8)
            must_share = -(-percent * len(grams) // 100)
            first = np.lexsort((grams, level))[:len(grams) - must_share + 1]
            first = first[level[first] > 0]
            out.append(grams[first].view(np.int64))
            owner.append(np.full(len(first), set_id, np.int64))
        return pa.table({"set_id": np.concatenate(owner), "gram": np.concatenate(out)})

    return choose


def block_links(percent: int):
    """Each connected set of a block part, tied to the smallest one it is connected with.

    Rows with `pivot` false are only compared with the others, not with each other.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["grams"].map(len).to_numpy() // 8
        grams = np.frombuffer(b"".join(rows["grams"]), np.uint64)
        owner = np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(grams, kind="stable")
        new = runs(grams[order])
        column = np.empty(len(grams), np.int64)
        column[order] = np.repeat(np.arange(len(new)), np.diff(new, append=len(order)))
        holders, first, last = owner[order], new, np.append(new[1:], len(order))
        start = np.cumsum(sizes) - sizes
        group = np.arange(len(rows))
        ids, pivots = rows["set_id"].to_numpy(), rows["pivot"].to_numpy()
        main = None
        for row in np.flatnonzero(pivots):
            if main is not None and group[row] == group[main]:
                continue  # all links of the sets outside this group are found from their side
            columns = column[start[row]:start[row] + sizes[row]]
            overlap = np.bincount(np.concatenate([holders[first[c]:last[c]] for c in columns]), minlength=len(rows))
            similar = 100 * overlap >= percent * (sizes + sizes[row] - overlap)
            for other in np.unique(group[similar]):
                group[group == other] = group[row]
            if main is None and pivots.all():
                main = row
        order = np.lexsort((ids, group))
        first = runs(group[order])
        lowest = np.repeat(ids[order][first], np.diff(first, append=len(order)))
        tied = ids[order] != lowest
        return pd.DataFrame({"a": ids[order][tied], "b": lowest[tied]})

    return run


def similar_sets(sets: DataFrame, percent: int, block_ngrams: int) -> DataFrame:
    """(node, root) for all sets connected by similarity, from distinct (set_id, size, grams)."""
    blocks = shuffle_width(sets.sparkSession) * 2
    rated = (sets.mapInArrow(pack_sets(blocks), PACKED).groupBy("block")
             .applyInArrow(rarity(blocks), "group long, sets binary, counts binary, levels binary, block int"))
    grouped = sets.select(F.pmod("set_id", F.lit(blocks)).cast("long").alias("group"), "set_id", "grams")
    rare = stored(grouped.groupBy("group").cogroup(rated.groupBy("group")).applyInArrow(rarest_ngrams(blocks, percent), "set_id long, gram long"), "rare-ngrams")
    hubs = rare.groupBy("gram").agg(F.min("set_id").alias("hub"))
    near = connected(rare.join(hubs, "gram").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    near = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct())
    placed = stored(sets.join(near.withColumnRenamed("node", "set_id"), "set_id"), "blocks")
    parts = placed.groupBy("root").agg(F.ceil(F.sum("size") / block_ngrams).alias("parts"))
    rows = placed.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).withColumn("pivot", F.lit(True))
    split = rows.where("parts > 1")
    hub_rows = split.where("set_id = root").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    columns = ["root", "part", "set_id", "grams", "pivot"]
    first = rows.where("parts = 1 or set_id != root").select(columns).unionByName(hub_rows.select(columns))
    links = stored(first.groupBy("root", "part").applyInPandas(block_links(percent), "a long, b long"), "similar")
    if split.isEmpty():
        return links.withColumnsRenamed({"a": "node", "b": "root"})
    groups = connected(links)
    of = groups.select(F.col("node").alias("set_id"), F.col("root").alias("group"))
    known = split.join(of, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    hub_group = known.where("set_id = root").select("root", F.col("group").alias("hub_group"))
    outside = known.join(hub_group, "root").where("group != hub_group").drop("hub_group")
    compared = outside.select("root", F.col("part").alias("from_part")).distinct()
    pairs = ["root", "from_part", "part", "set_id", "grams", "pivot"]
    against = split.join(compared, "root").where("part != from_part").withColumn("pivot", F.lit(False)).select(pairs)
    pivots = (outside.withColumn("from_part", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .where("part != from_part").select(pairs))
    more = against.unionByName(pivots).groupBy("root", "from_part", "part").applyInPandas(block_links(percent), "a long, b long")
    return connected(links.unionByName(more))


def similar_groups(docs: DataFrame, width: int = NGRAM_WORDS, percent: int = PERCENT, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    A document's set holds its distinct runs of `width` words, A-Z lower-cased; with fewer
    words, the whole sequence.  Documents link when 100 * shared >= percent * all n-grams of
    both.  component_id is the smallest doc_id reachable by links, itself included.  Documents
    without words, null texts included, have no n-grams and no links.  Rows that repeat an id
    are compared like any others.
    """
    spark = docs.sparkSession
    blocks = shuffle_width(spark) * 2
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    may_link = stored(
        docs.select("text").mapInArrow(pack_texts(width, blocks), PACKED).groupBy("block")
        .applyInArrow(shared_ngrams(blocks), "group long, sets binary, sizes binary, shared binary")
        .groupBy("group").applyInArrow(sets_that_may_link(percent), "set_id long").withColumn("may_link", F.lit(True)), "may-link")
    if may_link.count() <= BROADCAST_ROWS:
        may_link = F.broadcast(may_link)
    members = stored(
        docs.select("doc_id", "text").mapInArrow(describe_sets(width), f"doc_id {doc_id}, set_id long, size long, grams binary")
        .join(may_link, "set_id", "left").withColumn("grams", F.when(F.col("may_link"), F.col("grams"))).drop("may_link"), "ngram-sets")
    groups = similar_sets(members.where("grams is not null").dropDuplicates(["set_id"]).select("set_id", "size", "grams"), percent, block_ngrams)
    # Without words every document is a group of its own.
    labelled = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                .select("doc_id", "size", F.when(F.col("size") > 0, F.coalesce("root", "set_id")).alias("group")))
    lowest = labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "group", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("lowest", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, width: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """`docs` without the rows whose group has a smaller doc_id.

    Rows that repeat an id stay or go together; rows with a null id stay.
    """
    gone = stored(similar_groups(docs, width, percent).where("component_id < doc_id").select("doc_id").distinct(), "near-copies")
    if gone.count() <= BROADCAST_ROWS:
        gone = F.broadcast(gone)
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(table(spark, folder, "documents"))
