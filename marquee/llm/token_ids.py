"""Encode whole text columns with a `tokenizers` file, remembering the ids of words."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marquee.llm.words import BYTE_VALUE, CHUNK_BYTES, IN_WORD, mix, powers, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 4_000_000
SPACE, LINE_FEED = 0x20, 0x0A
#: Bytes that surely start a character other than white space.
PLAIN = IN_WORD.copy()
PLAIN[[*range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default the byte-level BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Text columns to token ids, without special tokens.

    Byte-level tokenizers that split at words start a new split at a space or line feed
    that stands alone before a character.  Such a piece has the same ids wherever it
    stands, so each is encoded once and then looked up by its hash.  Texts above
    CHUNK_BYTES, and texts for any other kind of tokenizer, are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not spec.get("normalizer"))
        self.forget()

    def forget(self) -> None:
        self.hashes, self.first, self.count = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.values, self.used = np.empty(1 << 20, np.uint32), 0

    def encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum())), count

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        # One call for all pieces, each a word of its own: cheaper than a result object for each.
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids, count = np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))
        while self.used + len(ids) > len(self.values):
            self.values = np.concatenate([self.values, np.empty_like(self.values)])
        self.values[self.used:self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.used += len(ids)

    def encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie one after the other in `data`, and how many each has."""
        filled = offsets[:-1] < offsets[1:]
        plain, inside = PLAIN[data], IN_WORD[data]
        cut = np.zeros(len(data), bool)
        cut[1:-1] = plain[2:] & ((data[1:-1] == SPACE) | (data[1:-1] == LINE_FEED) & inside[:-2])
        cut[offsets[1:][filled] - 1] = False
        cut[offsets[:-1][filled]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        up, down = powers(CHUNK_BYTES)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
        distinct, sample, which = np.unique(mix((sums[end] - sums[start]) * down[start]), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        known[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] == distinct[at < len(self.hashes)]
        if not known.all():
            text = data.tobytes()
            new = sample[~known]
            self.learn(distinct[~known], [text[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)])
            at = np.searchsorted(self.hashes, distinct)
        count = self.count[at][which]
        ends = np.cumsum(count)
        ids = self.values[np.repeat(self.first[at][which] - ends + count, count) + np.arange(ends[-1])]
        total = np.concatenate([[0], ends])[np.searchsorted(start, offsets)]
        return ids, np.diff(total)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, each text's closed by `end_id` if given, and the n + 1 places where they start."""
        data, offsets = text_bytes(texts)
        ids, counts, row = [], [], 0
        while row < len(texts):
            end = max(int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1, row + 1)
            part = data[offsets[row]:offsets[end]]
            if self.by_word and 0 < len(part) <= CHUNK_BYTES:
                found, count = self.encode_chunk(part, offsets[row:end + 1] - offsets[row])
            else:
                found, count = self.encode_whole([part[a:b].tobytes().decode() for a, b in zip(offsets[row:end] - offsets[row], offsets[row + 1:end + 1] - offsets[row], strict=True)])
            if end_id is not None:
                found, count = np.insert(found, np.cumsum(count), end_id), count + 1
            ids.append(found)
            counts.append(count)
            row = end
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.concatenate([[0], np.cumsum(np.concatenate([np.empty(0, np.int64), *counts]))])


@lru_cache(maxsize=1)
def encoder(definition: str) -> TextEncoder:
    """One encoder for each Python worker, so that its words last from task to task."""
    return TextEncoder(definition)


def shared_definition(spark: SparkSession, path: str | None):
    """The tokenizer file as a broadcast value: one file, read where the job starts."""
    return spark.sparkContext.broadcast(tokenizer_json(path))
