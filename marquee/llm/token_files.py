"""Store token ids as ORC files and read them back.

ORC keeps integers run-length encoded in stripes that tasks read in parallel.  Row
indexes and Bloom filters on doc_id let a lookup skip stripes and row groups.  Files
hold ascending ranges of doc_id, so the files in name order are the whole corpus in order.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import running_total, shuffle_width, stored, table
from marquee.llm.token_ids import encoder, shared_definition
from marquee.session import new_work_dir

END_ID = 2


def write_token_files(docs: DataFrame, path: str, end_id: int | None = END_ID, tokenizer: str | None = None) -> None:
    """Write doc_id, row (place in the file, from 0) and ids for each row of `docs` (doc_id, text).

    Rows are in ascending doc_id order, a null id first; rows that repeat an id are
    ordered by text.  Null text is empty text.  `end_id`, if given, closes each document.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids, starts = encoder(definition.value).encode(part.column(1), end_id)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.arange(row, row + len(part))), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.view(np.int32)))],
                    ["doc_id", "row", "ids"])
                row += len(part)

    (docs.select("doc_id", "text").repartitionByRange(shuffle_width(spark), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, ids array<int>")
     .write.options(**{"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "1000"}).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files, with the number of each row's file."""
    return spark.read.orc(path).withColumn("file", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int"))


def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's ids reduced to their number and checksum."""
    for batch in batches:
        ids = batch.column("ids")
        bounds = ids.offsets.to_numpy()
        data = memoryview(ids.values.buffers()[1]).cast("B") if len(ids.values) else memoryview(b"")
        shift = ids.values.offset
        sums = [zlib.crc32(data[4 * (a + shift):4 * (b + shift)]) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("file"), batch.column("row"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "file", "row", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids before it in all files), n_tokens and ids_crc32 of each stored document."""
    rows = read_token_files(spark, path)
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    digests = stored(rows.mapInArrow(digest, f"doc_id {doc_id}, file int, row long, n_tokens long, ids_crc32 long"), "token-digests")
    return running_total(digests, [], F.col("file"), [F.col("row")], F.col("n_tokens"), "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids, each closed by id 2, and describe what the files hold."""
    path = new_work_dir(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), path)
    return token_file_index(spark, path)
