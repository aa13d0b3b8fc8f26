"""Fingerprint documents so that two versions show which paragraphs differ.

A fingerprint is an invertible Bloom lookup table of the digests of a text's paragraphs and words:
each digest is added to three cells, which keep a count, a sum of digests and a sum of
check values.  Subtracting the tables of two versions cancels what they share.  Cells with a
single digest left give it away; taking it out of its other cells frees more, until all
differing digests are known.

A stored fingerprint has room for a modest number of differences, which keeps it shorter than all but
very short texts.  Where the texts are at hand, larger tables are compared, so that any number can be told apart.

A paragraph here is a line, or a sentence of it.  Every text adds its single words too,
so that a paragraph with one changed word still counts as mostly the same, and texts of
any two sizes can be compared.
"""

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import shuffle_width, table
from marquee.llm.words import BYTE_VALUE, CHUNK_BYTES, IN_WORD, mix, powers, text_bytes, word_hashes

CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
PLACES = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
CHECK = np.uint64(0xD6E8FEB86659FD93)
SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
#: Texts described at a time; their tables should fit a processor's cache.
ROWS = 100


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each paragraph of the texts starts and ends in their bytes."""
    filled = offsets[:-1] < offsets[1:]
    begins = np.zeros(len(data), bool)
    begins[1:] = data[:-1] == 0x0A
    begins[1:] |= SENTENCE_END[data[:-1]] & ~IN_WORD[data[1:]]
    begins[offsets[:-1][filled]] = True
    start = np.flatnonzero(begins)
    return start, np.append(start[1:], len(data))


def piece_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A digest for each paragraph and each word of each text, the text it belongs to, and its place.

    Repeats within a text differ.  Places count the paragraphs of all texts, then their words.
    """
    column = pa.array(texts, pa.string())
    data, offsets = text_bytes(column)
    start, end = paragraphs(data, offsets)
    up, down = powers(max(CHUNK_BYTES, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    digests = mix((sums[end] - sums[start]) * down[start])
    owner = np.searchsorted(offsets[1:], start, "right")
    words, starts = word_hashes(column)
    digests = np.concatenate([digests, mix(words + CHECK)])
    owner = np.concatenate([owner, np.repeat(np.arange(len(texts)), np.diff(starts))])
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.ones(len(digests), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
    repeat = np.arange(len(digests)) - np.maximum.accumulate(np.where(new, np.arange(len(digests)), 0))
    return mix(digests + repeat.astype(np.uint64) * CHECK), owner, order


def part_bits(n: np.ndarray) -> np.ndarray:
    """Each of a table's three parts has 2**bits cells, for n digests."""
    return np.ceil(np.log2(n / 2 + 2)).astype(np.int64)


def stored_bits(n: np.ndarray) -> np.ndarray:
    """The same for a stored table, which has room for about a tenth of n digests to differ."""
    return np.ceil(np.log2(n / 32 + 2)).astype(np.int64)


class Tables:
    """One table for each text, all in common arrays."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.start = np.concatenate([[0], np.cumsum(3 << bits)])
        self.count = np.zeros(self.start[-1], np.int64)
        self.digest = np.zeros(self.start[-1], np.uint64)
        self.check = np.zeros(self.start[-1], np.uint64)
        self.check_mask = np.uint64(0xFFFFFFFFFFFFFFFF)

    @classmethod
    def of(cls, pieces: tuple[np.ndarray, ...], n: int) -> "Tables":
        """The tables of n texts, from their pieces."""
        tables = cls(part_bits(np.bincount(pieces[1], minlength=n)))
        tables.add(*pieces[:2], 1)
        return tables

    @classmethod
    def between(cls, a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], bits: np.ndarray, texts: np.ndarray) -> "Tables":
        """Tables of a minus those of b for some of the texts; `bits` has one entry for every text."""
        place = np.full(len(bits), -1)
        place[texts] = np.arange(len(texts))
        tables = cls(bits[texts])
        for (digests, owner, _), sign in ((a, 1), (b, -1)):
            here = place[owner] >= 0
            tables.add(digests[here], place[owner[here]], sign)
        return tables

    @classmethod
    def read(cls, strings: list[str | None]) -> "Tables":
        """The tables that `strings` wrote, which keeps half of each check value; null is an empty text."""
        cells = [np.frombuffer(base64.b64decode(s), CELL) if s else np.zeros(6, CELL) for s in strings]
        tables = cls(np.array([(len(c) // 3).bit_length() - 1 for c in cells], np.int64))
        every = np.concatenate([np.empty(0, CELL), *cells])
        tables.count, tables.digest, tables.check = every["count"].astype(np.int64), every["digest"].copy(), every["check"].astype(np.uint64)
        tables.check_mask = np.uint64(0xFFFFFFFF)
        return tables

    def minus(self, other: "Tables") -> "Tables":
        """What is left when each text's other table is taken away; the larger of the two is folded to the smaller one's size."""
        bits = np.minimum(self.bits, other.bits)
        left, right = self.folded(bits), other.folded(bits)
        left.check_mask = self.check_mask & other.check_mask
        for name in ("count", "digest", "check"):
            into = getattr(left, name)
            np.subtract(into, getattr(right, name), out=into)
        return left

    def folded(self, bits: np.ndarray) -> "Tables":
        """The tables that the same digests would have made with fewer cells; `bits` are at most the present ones."""
        small = Tables(bits)
        small.check_mask = self.check_mask
        for i, (had, has) in enumerate(zip(self.bits.tolist(), bits.tolist(), strict=True)):
            for name in ("count", "digest", "check"):
                cells = getattr(self, name)[self.start[i]:self.start[i + 1]]
                getattr(small, name)[small.start[i]:small.start[i + 1]] = cells.reshape(3, -1, 1 << has).sum(1).ravel() if had > has else cells
        return small

    def add(self, digests: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> np.ndarray:
        """Add digests to the tables of their texts; returns the cells that changed."""
        sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        factor = sign.astype(np.uint64)
        check = mix(digests ^ CHECK)
        mask = (np.uint64(1) << self.bits[owner].astype(np.uint64)) - np.uint64(1)
        changed = []
        for part, place in enumerate(PLACES):
            cell = self.start[owner] + (part << self.bits[owner]) + (mix(digests * place) & mask).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.add.at(self.digest, cell, digests * factor)
            np.add.at(self.check, cell, check * factor)
            changed.append(cell)
        return np.concatenate(changed)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The digests that could be taken out, their texts and signs, and which tables are empty then."""
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        cells = np.arange(len(self.count))
        while True:
            single = cells[np.abs(self.count[cells]) == 1]
            sign = self.count[single]
            digests = self.digest[single] * sign.astype(np.uint64)
            pure = (self.check[single] - mix(digests ^ CHECK) * sign.astype(np.uint64)) & self.check_mask == 0
            single, sign, digests = single[pure], sign[pure], digests[pure]
            if not len(single):
                filled = (self.count != 0) | (self.digest != 0)
                left = np.add.reduceat(filled, self.start[:-1], dtype=np.int64) if len(self.bits) else self.bits
                return *(np.concatenate(x) for x in zip(*found, strict=True)), left == 0
            owner = np.searchsorted(self.start, single, "right") - 1
            _, once = np.unique(digests ^ mix(owner.astype(np.uint64)), return_index=True)
            cells = self.add(digests[once], owner[once], -sign[once])
            found.append((digests[once], owner[once], sign[once]))

    def fingerprints(self, pieces: tuple[np.ndarray, ...]) -> list[str]:
        """The stored form of each text's table, from the pieces that it was made of."""
        return self.folded(stored_bits(np.bincount(pieces[1], minlength=len(self.bits)))).strings()

    def strings(self) -> list[str]:
        cells = np.empty(len(self.count), CELL)
        cells["count"], cells["digest"], cells["check"] = self.count, self.digest, self.check.astype(np.uint32)
        data = cells.tobytes()
        return [base64.b64encode(data[CELL.itemsize * a:CELL.itemsize * b]).decode() for a, b in zip(self.start, self.start[1:])]


def differences(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], tables: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests that one of two versions has alone, their texts, and their side: 1 for version a, -1 for b.

    `tables` are those of a minus those of b.  Texts whose differences do not fit get larger ones.
    """
    found, bits, left = [], tables.bits.copy(), np.arange(len(tables.bits))
    while True:
        digests, owner, side, done = tables.peel()
        whole = done[owner]
        found.append((digests[whole], left[owner[whole]], side[whole]))
        left = left[~done]
        if not len(left):
            return tuple(np.concatenate(x) for x in zip(*found, strict=True))
        bits[left] += 1
        tables = Tables.between(a, b, bits, left)


def likeness(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], differing: np.ndarray, n: int) -> np.ndarray:
    """Shared paragraphs and words as a share of all those of two versions, for n pairs of texts; 1 if both are empty.

    `differing` has the text of each difference.
    """
    every, differing = (np.bincount(x, minlength=n) for x in (np.concatenate([a[1], b[1]]), differing))
    return np.where(every > 0, (every - differing) / np.maximum(every + differing, 1), 1.0)


def compare_texts(before: list[str], after: list[str]) -> pd.DataFrame:
    """Fingerprints of two versions of each text, their likeness, and the paragraphs that only one of them has."""
    n = len(before)
    pieces = [piece_digests(x) for x in (before, after)]
    tables = [Tables.of(x, n) for x in pieces]
    digests, owner, side = differences(*pieces, tables[0].minus(tables[1]))
    own = []
    for texts, (all_digests, all_owner, place), sign in zip((before, after), pieces, (1, -1), strict=True):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        start, end = paragraphs(data, offsets)
        alone = np.isin(all_digests ^ mix(all_owner.astype(np.uint64)), (digests ^ mix(owner.astype(np.uint64)))[side == sign])
        own.append([[] for _ in texts])
        for i in np.sort(place[alone & (place < len(start))]):
            own[-1][np.searchsorted(offsets[1:], start[i], "right")].append(data[start[i]:end[i]].tobytes().decode())
    return pd.DataFrame({"fingerprint_before": tables[0].fingerprints(pieces[0]), "fingerprint_after": tables[1].fingerprints(pieces[1]),
                         "likeness": likeness(*pieces, owner, n), "removed": own[0], "added": own[1]})


def compare_stored(before: list[str | None], after: list[str | None]) -> pd.DataFrame:
    """The digests that only one of two stored fingerprints has, and whether these are all."""
    digests, owner, side, done = Tables.read(before).minus(Tables.read(after)).peel()
    own = {}
    for name, sign in (("only_before", 1), ("only_after", -1)):
        mine = np.flatnonzero(side == sign)
        mine = mine[np.argsort(owner[mine], kind="stable")]
        own[name] = np.split(digests[mine].view(np.int64), np.searchsorted(owner[mine], np.arange(1, len(done))))
    return pd.DataFrame(own | {"complete": done})


def in_slices(compare, before: pd.Series, after: pd.Series) -> pd.DataFrame:
    before, after = (x.astype(object).where(x.notna(), "").tolist() for x in (before, after))
    return pd.concat([compare(before[i:i + ROWS], after[i:i + ROWS]) for i in range(0, max(len(before), 1), ROWS)], ignore_index=True)


def version_differences(before: Column | str, after: Column | str) -> Column:
    """Compare two text columns: fingerprint_before, fingerprint_after, likeness, and the paragraphs `removed` and `added`.

    Null text is empty text.  Paragraphs keep their order, and of repeated ones the last are the extra ones.
    """
    @F.pandas_udf("fingerprint_before string, fingerprint_after string, likeness double, removed array<string>, added array<string>")
    def compared(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        return in_slices(compare_texts, a, b)

    return compared(before, after)


def fingerprint_differences(before: Column | str, after: Column | str) -> Column:
    """Compare two columns of stored fingerprints without their texts: only_before, only_after and complete.

    The first two are the digests of paragraphs and words that one version has alone.  `complete` is false
    if there are more than the smaller table can tell apart; then some are missing, and the texts must be compared.
    """
    @F.pandas_udf("only_before array<long>, only_after array<long>, complete boolean")
    def compared(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        return in_slices(compare_stored, a, b)

    return compared(before, after)


def versions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text and of the version that takes its second half from the next text."""
    waiting: list[tuple[int, int, str]] = []  # part, doc_id, text
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            columns = [c.to_pylist() for c in batch.slice(at, ROWS).select(["part", "doc_id", "text", "ahead"]).columns]
            ids, texts, following = [], [], []
            for part, doc_id, text, ahead in zip(*columns, strict=True):
                if waiting and waiting[0][0] == part:
                    ids.append(waiting[0][1])
                    texts.append(waiting[0][2])
                    following.append(text or "")
                waiting = [] if ahead else [(part, doc_id, text or "")]
            if ids:
                yield describe(ids, texts, following)


def describe(ids: list[int], texts: list[str], following: list[str]) -> pa.RecordBatch:
    n = len(texts)
    edited = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(texts, following, strict=True)]
    own, changed, after = (piece_digests(x) for x in (texts, edited, following))
    tables, changed_tables = (Tables.of(x, n) for x in (own, changed))
    # Neighbours rarely share much, so their table has room for all pieces of both.
    apart = Tables.between(own, after, part_bits(np.bincount(np.concatenate([own[1], after[1]]), minlength=n)), np.arange(n))
    near = [likeness(own, x, differences(own, x, t)[1], n) for x, t in ((changed, tables.minus(changed_tables)), (after, apart))]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
         pa.array(tables.fingerprints(own)), pa.array(changed_tables.fingerprints(changed)), pa.array(near[0]), pa.array(near[1])],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint beside that of an edited version and its likeness to both neighbours.

    The edited version has the text's last floor(n_chars / 2) characters replaced by as many
    from the start of the next document in doc_id order (all, if it has fewer); the last is followed by the first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    Null text is empty text.  Rows that repeat an id follow each other in text order.  Rows with a null id are left out.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    parts = shuffle_width(spark) * 4
    cuts = sorted(set(rows.select(F.col("doc_id").cast("double").alias("at")).approxQuantile("at", [i / parts for i in range(1, parts)], 0.2 / parts)))
    bucket = Bucketizer(splits=[-float("inf"), *cuts, float("inf")] if cuts else [-float("inf"), 0.0, float("inf")], inputCol="at", outputCol="bucket")

    def placed(df: DataFrame) -> DataFrame:
        return bucket.transform(df.withColumn("at", F.col("doc_id").cast("double"))).withColumn("part", F.col("bucket").cast("int")).drop("at", "bucket")

    # One row per part.  The first document of each part also goes to the part before it.
    first = [tuple(r) for r in placed(rows.select("doc_id")).groupBy("part").agg(F.min("doc_id").alias("first")).orderBy("part").collect()]
    before = spark.createDataFrame([(doc_id, first[i - 1][0]) for i, (_, doc_id) in enumerate(first)], "doc_id long, before int")
    sent = (placed(rows).join(F.broadcast(before), "doc_id", "left")
            .withColumn("to", F.explode(F.array_compact(F.array(F.struct("part", F.lit(False).alias("ahead")),
                                                               F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("ahead")))))))
            .select("to.part", "to.ahead", "doc_id", "text"))
    return (sent.repartition(shuffle_width(spark), "part").sortWithinPartitions("part", "ahead", "doc_id", "text")
            .mapInArrow(versions, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version."""
    return compare_with_next(table(spark, folder, "documents"))
