"""Remove passages that already occur in an earlier document.

Relative Lempel-Ziv parsing: each document is factored greedily into stretches that
can be copied from the documents before it.  The reference is the whole corpus, indexed
by the hash of every run of `width` words and dealt into blocks by hash.  Every block
reports at which words of a document such a run occurs earlier; a factor goes on as long
as its next run is found, in whichever block.  So a passage that goes on across the end
of one copy into another is found too, and a factor never has less than `width` words.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hash_blocks import block_bounds, by_group, joined, packed_rows, runs, slices
from marquee.llm.tables import free_name, shuffle_width, stored, table
from marquee.llm.words import mix, text_bytes, whole_windows, window_hashes, word_hashes

MIN_WORDS = 50
#: Rows of the table of factors that may be sent whole to every executor.
BROADCAST_ROWS = 1_000_000
SEPARATORS = b" \t\n\v\f\r"


def index_windows(width: int, blocks: int):
    """Rows of one block each: its hashes, with the document and place of each."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words, starts = word_hashes(batch.column("text"))
            first, owner = whole_windows(starts, width)
            hashes = window_hashes(words, width)[first]
            place = first - starts[owner]
            order, bounds = block_bounds(hashes, blocks)
            ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
            out = []
            for block in np.flatnonzero(np.diff(bounds)):
                at = order[bounds[block]:bounds[block + 1]]
                new = runs(owner[at])
                docs = owner[at][new]
                out.append((block, ids[docs].astype(np.int64).tobytes(), keys[docs].astype(np.uint32).tobytes(),
                            np.diff(new, append=len(at)).astype(np.uint32).tobytes(), hashes[at].tobytes(),
                            (place[at] & 0xFFFF).astype(np.uint16).tobytes(), (place[at] >> 16).astype(np.uint16).tobytes()))
            names = ["block", "docs", "text_keys", "counts", "hashes", "low", "high"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*out, strict=True))], names)

    return index


def earlier_copies(groups: int):
    """The places in each document where a run of one block starts that an earlier document has."""

    def find(rows: pa.Table) -> pa.Table:
        hashes = joined(rows["hashes"], np.uint64)
        counts = joined(rows["counts"], np.uint32)
        entry = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        order = np.argsort(hashes)
        new = runs(hashes[order])
        docs = joined(rows["docs"], np.int64)
        held = docs[entry[order]]
        repeated = held > np.repeat(np.minimum.reduceat(held, new), np.diff(new, append=len(order)))
        at = order[repeated]
        del hashes, order, held
        low, high = (joined(rows[c], np.uint16)[at].astype(np.uint32) for c in ("low", "high"))
        docs, keys = docs[entry[at]], joined(rows["text_keys"], np.uint32)[entry[at]]
        order, found, bounds = by_group(mix(docs.view(np.uint64)).astype(np.int64), groups)
        return packed_rows(found, bounds, docs=docs[order], text_keys=keys[order], places=(low | high << np.uint32(16))[order])

    return find


def chain_factors(width: int):
    """Join the places of each document's repeated runs into factors: word ranges, as pairs of begin and end."""

    def chain(rows: pa.Table) -> pa.Table:
        docs, keys, place = joined(rows["docs"], np.int64), joined(rows["text_keys"], np.uint32).astype(np.int64), joined(rows["places"], np.uint32).astype(np.int64)
        order = np.lexsort((place, keys, docs))
        docs, keys, place = docs[order], keys[order], place[order]
        new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1])]) if len(docs) else np.empty(0, bool)
        begin = np.flatnonzero(new | (np.diff(place, prepend=0) > width))
        end = np.append(begin[1:], len(place)) - 1
        factors = np.stack([place[begin], place[end] + width], 1).ravel()
        first = np.searchsorted(begin, np.flatnonzero(new))
        return pa.table({"doc_id": docs[new], "text_key": keys[new],
                         "factors": pa.ListArray.from_arrays(pa.array((2 * np.append(first, len(begin))).astype(np.int32)), pa.array(factors))})

    return chain


def repeated_factors(docs: DataFrame, width: int = MIN_WORDS) -> DataFrame:
    """The word ranges of each document that occur in documents with a smaller doc_id.

    Takes (doc_id, text); returns doc_id, text_key (CRC-32 of the text) and factors, an
    array begin, end, begin, end, ... of words, for documents that have any.  A word is
    in a range exactly if it lies in a run of `width` words that also starts in a document
    with a smaller id.  Rows with a null id are neither reference nor searched.  Rows that
    repeat an id do not repeat each other.
    """
    blocks = shuffle_width(docs.sparkSession) * 2
    keyed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.crc32(F.col("text").cast("binary")).alias("text_key")).where("text is not null")
    index = keyed.mapInArrow(index_windows(width, blocks), "block int, docs binary, text_keys binary, counts binary, hashes binary, low binary, high binary")
    copies = index.groupBy("block").applyInArrow(earlier_copies(blocks), "group long, docs binary, text_keys binary, places binary")
    return copies.groupBy("group").applyInArrow(chain_factors(width), "doc_id long, text_key long, factors array<long>")


def with_factors(docs: DataFrame, width: int = MIN_WORDS, name: str = "factors") -> DataFrame:
    """All rows and columns of `docs`, with their factors (null: none) under `name`."""
    factors = stored(repeated_factors(docs, width), "factors").withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key", "factors": name})
    if factors.count() <= BROADCAST_ROWS:
        factors = F.broadcast(factors)
    match = (F.col("doc_id") == F.col("_doc_id")) & (F.crc32(F.col("text").cast("binary")) == F.col("_text_key"))
    return docs.join(factors, match, "left").drop("_doc_id", "_text_key")


def without_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its factors, the last column; what is left keeps its own spacing."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for row, factors in enumerate(batch.column(-1).to_pylist()):
            if factors:
                text = texts[row].encode()
                starts = word_starts(text)
                cuts = [0, *(starts[w] for w in factors), len(text)]
                texts[row] = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)).decode()
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).drop_columns([batch.schema.names[-1]])


def word_starts(text: bytes) -> list[int]:
    """The byte where each word starts, and the end of the text."""
    data, _ = text_bytes(pa.array([text], pa.binary()))
    inside = ~np.isin(data, np.frombuffer(SEPARATORS, np.uint8))
    return [*np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])).tolist(), len(text)]


def remove_repeated_passages(docs: DataFrame, width: int = MIN_WORDS) -> DataFrame:
    """`docs` with every repeated passage cut out of `text`; all rows and columns stay.

    Which passages those are, see `repeated_factors`.  Null texts stay null.
    """
    found = with_factors(docs, width, free_name(docs, "factors"))
    return found.mapInArrow(without_factors, docs.schema)


def describe_kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, factors in zip(batch.column("text").to_pylist(), batch.column("factors").to_pylist(), strict=True):
            words = (text or b"").split()
            kept = words
            if factors:
                cuts = [0, *factors, len(words)]
                kept = [w for a, b in zip(cuts[::2], cuts[1::2], strict=True) for w in words[a:b]]
            out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        n_words, n_removed, digest = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digest, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_sha256"])


def kept_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document has and loses, and a digest of the words it keeps."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (with_factors(docs).select("doc_id", F.col("text").cast("binary").alias("text"), "factors")
            .mapInArrow(describe_kept, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string"))
