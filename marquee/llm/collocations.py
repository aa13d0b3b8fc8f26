"""Find the word pairs, triples and quadruples that stick together, with stripes.

A stripe belongs to a prefix of up to three words and counts every word that follows it.  Stripes
of different texts merge by adding their counters.  Merged stripes hold all that scoring needs:

* an entry is the frequency of the prefix extended by its word,
* the entry of a prefix's own last word, one stripe up, is the frequency of the prefix,
* the largest entry of a stripe is the most frequent longer phrase that the prefix begins.

Most phrases are rare.  A first pass counts phrases by hash, four bytes each, and marks the frequent
ones in a bitmap of fixed size.  The second pass makes stripes only of marked phrases.  Phrases
that share a hash or a mark are counted together in the first pass, so it can mark rare ones, more of them
the larger the input, but never miss a frequent one.  Merged counters are exact and drop the rare ones.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.hash_blocks import block_bounds, joined, runs
from marquee.llm.tables import shuffle_width, stored, table
from marquee.llm.words import BYTE_VALUE, mix, powers

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
#: A candidate goes if a longer one has at least this percentage of its occurrences.
SUBSUMED_PERCENT = 80

#: The bitmap of frequent phrases has two to this power bits, 16 MB, whatever the size of the input.
MARK_BITS = 27
CHUNK_BYTES = 1 << 20
#: Hashes, and entries of stripes, that a task gathers before it merges and passes them on.
GATHERED_HASHES = 4_000_000
GATHERED_ENTRIES = 600_000

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
IN_WORD = ~(ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STEP = np.uint64(0x9E3779B97F4A7C15)

STRIPES = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("next", pa.string()), ("n", pa.int64())])


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """All texts of each language joined by line feeds, in lower case, in chunks that end where a piece does."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
            waiting[lang].append(text)
            sizes[lang] += len(text) + 1
            if sizes[lang] >= CHUNK_BYTES:
                yield from cut_pieces(lang, waiting.pop(lang))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield from cut_pieces(lang, texts)


def cut_pieces(lang: str, texts: list[bytes]) -> Iterator[tuple[str, np.ndarray]]:
    data = LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
    at = 0
    while at < len(data):
        end = at + CHUNK_BYTES
        while end < len(data):
            ahead = np.flatnonzero(ENDS_PIECE[data[end:end + CHUNK_BYTES]])
            if len(ahead):
                end += int(ahead[0])
                break
            end += CHUNK_BYTES
        yield lang, data[at:end]
        at = end


def chunk_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, and whether the next word is in the same piece."""
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(max(2 * CHUNK_BYTES, 1 << len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[data] * up[:len(data)])])
    piece = np.cumsum(ENDS_PIECE[data], dtype=np.int32)[starts]
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts]), np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def language_code(lang: str) -> np.uint64:
    data = np.frombuffer(f"lang {lang}".encode(), np.uint8)
    return mix(np.array([(BYTE_VALUE[data] * powers(2 * CHUNK_BYTES)[0][:len(data)]).sum()], np.uint64))[0]


def phrase_codes(lang: str, hashes: np.ndarray, together: np.ndarray, bitmap: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the words where a phrase starts, a hash of each phrase by language, and which of the phrases before it extends.

    With a bitmap, only marked phrases are given and extended.
    """
    at, code = np.arange(len(hashes)), np.full(len(hashes), language_code(lang))
    for length in range(1, LONGEST + 1):
        extended = np.flatnonzero(together[at + length - 2]) if length > 1 else at
        at = at[extended]
        code = mix(code[extended] * STEP + hashes[at + length - 1])
        if bitmap is not None:
            kept = marked(bitmap, code)
            at, code, extended = at[kept], code[kept], extended[kept]
        yield at, code, extended


def count_codes(blocks: int):
    """How often each hash occurs, packed by block of hashes: code and count in 32 bits each."""

    def packed(codes: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(codes), return_counts=True)
        order, bounds = block_bounds(found, blocks)
        found, n = found[order].astype(np.uint32), np.minimum(n[order], 0xFFFFFFFF).astype(np.uint32)
        filled = np.flatnonzero(np.diff(bounds))
        rows = [sorted_codes(found[bounds[b]:bounds[b + 1]], n[bounds[b]:bounds[b + 1]]) for b in filled]
        return pa.RecordBatch.from_pydict({"block": pa.array(filled, pa.int32()), "codes": pa.array([r[0] for r in rows], pa.binary()),
                                           "counts": pa.array([r[1] for r in rows], pa.binary())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, size = [], 0
        for lang, data in text_chunks(batches):
            _, _, hashes, together = chunk_words(data)
            codes += [code for _, code, _ in phrase_codes(lang, hashes, together)]
            size += len(hashes) * LONGEST
            if size >= GATHERED_HASHES:
                yield packed(codes)
                codes, size = [], 0
                pa.default_memory_pool().release_unused()
        if codes:
            yield packed(codes)

    return run


def sorted_codes(codes: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Codes as steps from one to the next, and counts.  First bytes come first, then second ones, and so on, which compresses well."""
    order = np.argsort(codes)
    steps = np.diff(codes[order], prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes(), counts[order].tobytes()


def read_codes(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)


def frequent_codes(min_count: int):
    def run(rows: pa.Table) -> pa.Table:
        codes = np.concatenate([read_codes(row) for row in rows.column("codes").to_pylist()])
        counted = np.sort(codes.astype(np.uint64) << np.uint64(32) | joined(rows.column("counts"), np.uint32))
        codes = (counted >> np.uint64(32)).astype(np.uint32)
        first = runs(codes)
        total = np.add.reduceat(counted & np.uint64(0xFFFFFFFF), first) if len(first) else first
        return pa.table({"mark": mark_of(codes[first[total >= min_count]])})

    return run


def mark_of(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.uint32) >> np.uint32(32 - MARK_BITS)).astype(np.int64)


def frequent_marks(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap with the marks of all phrases that occur `min_count` times in a language."""
    blocks = shuffle_width(texts.sparkSession) * 2
    marks = (texts.mapInArrow(count_codes(blocks), "block int, codes binary, counts binary")
             .groupBy("block").applyInArrow(frequent_codes(min_count), "mark long"))
    # One row for each 32,768 bits, so the size of what is collected is fixed.
    rows = marks.groupBy(F.shiftright("mark", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("mark").bitwiseAND(F.lit(32767))).alias("bits")).collect()
    bitmap = np.zeros((1 << MARK_BITS - 15, 4096), np.uint8)
    for part, bits in rows:
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def marked(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    mark = mark_of(codes)
    return (bitmap[mark >> 3] >> (mark & 7).astype(np.uint8) & 1).astype(bool)


def chunk_stripes(lang: str, data: np.ndarray, bitmap: np.ndarray) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Entries of all stripes of a chunk, those of a prefix together, and a hash of each entry's phrase."""
    starts, ends, hashes, together = chunk_words(data)
    yield pa.table([[lang], [""], pa.array([None], pa.string()), [len(starts)]], schema=STRIPES), np.array([language_code(lang)])
    _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    text = data.tobytes()
    words = pa.array([text[a:b] for a, b in zip(starts[sample], ends[sample])], pa.binary()).cast(pa.string())
    phrase, phrases = np.zeros(len(starts), np.int64), pa.array([""])
    for length, (at, code, extended) in enumerate(phrase_codes(lang, hashes, together, bitmap), 1):
        if not len(at):
            return
        found, sample, own, n = np.unique(phrase[extended] << 32 | word[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
        columns = [pa.array([lang]).take(pa.array(np.zeros(len(found), np.int64))), phrases.take(pa.array(found >> 32)),
                   words.take(pa.array(found & 0xFFFFFFFF)), pa.array(n)]
        yield pa.table(columns, schema=STRIPES), code[sample]
        phrase, phrases = own, pc.binary_join_element_wise(columns[1], columns[2], " ") if length > 1 else columns[2]


def merged(entries: pa.Table) -> pa.Table:
    """Stripes of the same prefix added up, entry by entry."""
    total = entries.group_by(["lang", "prefix", "next"]).aggregate([("n", "sum")])
    return total.select(["lang", "prefix", "next", "n_sum"]).rename_columns(STRIPES.names).cast(STRIPES)


def text_stripes(bitmap, blocks: int):
    """Stripes of each task's texts.  A row holds what goes to one block: part of every stripe, so that none is too large for a task."""

    def packed(gathered: list[tuple[pa.Table, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        entries, codes = pa.concat_tables([t for t, _ in gathered]), np.concatenate([c for _, c in gathered])
        order, bounds = block_bounds(codes, blocks)
        entries = entries.take(pa.array(order))
        for block in np.flatnonzero(np.diff(bounds)):
            out = pa.BufferOutputStream()
            part = merged(entries.slice(bounds[block], bounds[block + 1] - bounds[block])).sort_by([("lang", "ascending"), ("prefix", "ascending")]).combine_chunks()
            with pa.ipc.new_stream(out, STRIPES, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(part)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "stripes": pa.array([out.getvalue().to_pybytes()], pa.binary())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for lang, data in text_chunks(batches):
            for part in chunk_stripes(lang, data, bitmap.value):
                gathered.append(part)
                size += len(part[1])
            if size >= GATHERED_ENTRIES:
                yield from packed(gathered)
                gathered, size = [], 0
                pa.default_memory_pool().release_unused()
        if gathered:
            yield from packed(gathered)

    return run


def merge_stripes(min_count: int):
    """The stripes of a block, with entries below `min_count` left out."""

    def run(rows: pa.Table) -> pa.Table:
        total = merged(pa.concat_tables([pa.ipc.open_stream(part).read_all() for part in rows.column("stripes").to_pylist()]))
        kept = total.filter(pc.or_(pc.greater_equal(total["n"], min_count), pc.is_null(total["next"])))
        stripes = kept.group_by(["lang", "prefix"], use_threads=False).aggregate([("next", "list"), ("n", "list")])
        return stripes.select(["lang", "prefix", "next_list", "n_list"]).rename_columns(STRIPES.names)

    return run


def phrase_stripes(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, prefix, next, n): for each prefix the words that follow it `min_count` times, and how often.

    A long stripe is spread over several rows.  The empty prefix counts single words, and all words under null.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    blocks = shuffle_width(spark) * 2
    bitmap = spark.sparkContext.broadcast(frequent_marks(texts, min_count))
    return (texts.mapInArrow(text_stripes(bitmap, blocks), "block int, stripes binary").groupBy("block")
            .applyInArrow(merge_stripes(min_count), "lang string, prefix string, next array<string>, n array<long>"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, subsumed: int = SUBSUMED_PERCENT) -> DataFrame:
    """The `top` phrases of two to four words of each language by how exclusively their parts occur together.

    Takes lang (null: `und`) and text (null: empty); other columns are not read, and repeated rows count again.
    A phrase does not cross `.,;:!?` or a line break, and A-Z count as a-z.  Returns lang, rank from 1, phrase, a
    (its occurrences), l and r (those of its two parts), n (words of the language) and score, two million times
    a / (l + r) rounded down, for the cut into two parts where that is lowest.  Phrases that occur fewer than
    `min_count` times are left out, and so are those that mostly, by `subsumed` percent, occur within one longer phrase.
    Ties go to the more frequent, then to the phrase first in byte order.  An empty table gives an empty table.
    """
    stripes = stored(phrase_stripes(docs, min_count), "stripes")
    entries = stripes.select("lang", "prefix", F.explode(F.arrays_zip("next", "n")).alias("e")).select("lang", "prefix", "e.next", F.col("e.n").alias("a"))
    totals = entries.where("next is null").groupBy("lang").agg(F.sum("a").alias("n"))
    counts = stored(entries.where("next is not null").select("lang", F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "a")
                    .withColumn("words", F.split("phrase", " ")), "phrases")
    # A longer phrase holds a shorter one no more often than one that is longer by a single word does.
    begun = stripes.where(F.instr("prefix", " ") > 0).select("lang", F.col("prefix").alias("phrase"), F.array_max("n").alias("longer"))
    ended = counts.where(F.size("words") > 2).select("lang", F.array_join(F.slice("words", 2, LONGEST), " ").alias("phrase"), F.col("a").alias("longer"))
    longest = begun.unionByName(ended).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    candidates = (counts.where(F.size("words") > 1).join(longest, ["lang", "phrase"], "left")
                  .where(F.col("longer").isNull() | F.expr(f"100BD * longer < {subsumed}BD * a")))
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                        F.array_join(F.slice("words", F.col("k") + 1, F.lit(LONGEST)), " ").alias("rest"))
    scored = (parts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("(2000000BD * a) div (l + r)")))
    lowest = (scored.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("cut"))
              .select("lang", "phrase", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(table(spark, folder, "documents"))
