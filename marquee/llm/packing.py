"""Pack tokenized documents into as few fixed-length sequences as possible.

Minimum bin slack: each sequence takes the longest piece left and the combination
of other pieces that fills the rest best, found by subset sums over a bitset of
reachable lengths.  Only how many pieces have each length matters, so the search
works on that table, which never has more rows than a sequence has tokens.  While
the pieces of a combination last, the same combination stays the fullest, so it is
used for as many sequences as they allow.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hash_blocks import release_memory
from marquee.llm.tables import running_total, shuffle_width, stored, table
from marquee.llm.token_ids import encoder, shared_definition

SEQUENCE_TOKENS = 2048


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of which lengths fill `room` best, larger pieces first."""
    reach, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        left, size = min(counts[length], room // length), 1
        while left:
            take = min(size, left)
            reach |= reach << (take * length) & limit
            left, size = left - take, size * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def combinations(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of piece lengths, each with the number of sequences that use it."""
    left = {n: c for n, c in counts.items() if c and n}
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // c for n, c in chosen.items())
        for n, c in chosen.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
        yield chosen, times


def places(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """For each length, runs of its pieces: first piece, pieces a sequence, first sequence, offset there."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for chosen, times in combinations(counts, capacity):
        offset = 0
        for length in sorted(chosen, reverse=True):
            runs.setdefault(length, []).append((used.get(length, 0), chosen[length], sequence, offset))
            used[length] = used.get(length, 0) + chosen[length] * times
            offset += chosen[length] * length
        sequence += times
    return {n: np.array(r) for n, r in runs.items()}


def cut_pieces(definition, end_id: int | None, capacity: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = encoder(definition.value).encode(batch.column(1), end_id)
            counts = np.diff(starts)
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = counts[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            data = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((starts[row] + start).tolist(), (starts[row] + end).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(end - start), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
        release_memory()

    return cut


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int | None = 0, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes: one row per piece, from (doc_id, text).

    A document is its text's ids and then `end_id`, if one is given.  Only documents
    longer than `capacity` are cut, into full pieces after a first one that may be
    shorter.  Returns doc_id, piece (from 0), start (ids of the document before the
    piece), length, ids_crc32, sequence_id and offset.  The pieces of a sequence follow
    one another from offset 0 without a gap.  Null text is empty text; a document without
    any ids has no piece.  Rows that repeat an id are packed one by one.
    """
    spark = docs.sparkSession
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        cut_pieces(shared_definition(spark, tokenizer), end_id, capacity),
        f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long"), "pack-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = places(counts, capacity)
    numbered = running_total(pieces, ["length"], F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_width(spark) * 16)),
                             [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], F.lit(1), "number")

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for length, at in rows.groupby("length").indices.items():
                run = runs[length]
                number = rows["number"].to_numpy()[at]
                first, each, start, base = run[np.searchsorted(run[:, 0], number, "right") - 1].T
                sequence[at] = start + (number - first) // each
                offset[at] = base + (number - first) % each * length
            yield rows.drop(columns="number").assign(sequence_id=sequence, offset=offset)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered.select(*columns, "number").mapInPandas(
        place, f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each closed by id 0."""
    return pack_documents(table(spark, folder, "documents"))
