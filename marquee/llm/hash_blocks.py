"""Exchange of many hashes between documents, packed into few rows.

Hashes are dealt into blocks by value.  For each block and batch of documents one row
holds all its hashes as bytes, so a shuffle moves eight bytes a hash instead of a row.
What a block finds goes back in the same form, one row for each group of documents.
"""

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_ROWS = 1000
SLICE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts small enough for arrays with an entry for each word."""
    rows = max(1, min(SLICE_ROWS, len(batch) * SLICE_BYTES // max(batch.nbytes, 1)))
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)
    release_memory()


def release_memory() -> None:
    """Give unused memory back to the system, since a Python worker lives on after its task."""
    pa.default_memory_pool().release_unused()
    # Freed arrays of up to 32 MB stay with the C library unless it is asked to return them.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def block_bounds(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts the hashes of a block together, and the blocks + 1 places where blocks start."""
    block = ((hashes >> np.uint64(44)) % np.uint64(blocks)).astype(np.uint16 if blocks < 1 << 16 else np.uint32)
    order = np.argsort(block, kind="stable")
    return order, np.searchsorted(block[order], np.arange(blocks + 1))


def runs(values: np.ndarray) -> np.ndarray:
    """Places where a sorted array takes a new value."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The numbers packed in all rows of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def by_group(owners: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts the owners of a group together; the groups present, and the places where they start and the last ends."""
    group = owners % groups
    order = np.argsort(group, kind="stable")
    new = runs(group[order])
    return order, group[order][new], np.append(new, len(order))


def packed_rows(groups: np.ndarray, bounds: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each group, with its stretch of every array as bytes."""
    return pa.table({"group": pa.array(groups, pa.int64())} | {
        name: pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()) for name, values in columns.items()})
