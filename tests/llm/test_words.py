"""Hashes of words and windows against Python's own splitting."""

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import words as W
from marquee.llm.token_ids import TextEncoder, tokenizer_json

TEXTS = [None, "", "a", "a b", " a  b\n", "a" * 90, "x\x00y é ü", "b a", "ab", "ba ab\ta\x0bb\x0cc\rd e\x1fz", "one two three " * 30]


@pytest.mark.parametrize("chunk", [20, 1 << 21])
def test_equal_hashes_mean_equal_words(monkeypatch, chunk):
    monkeypatch.setattr(W, "CHUNK_BYTES", chunk)
    hashes, starts = W.word_hashes(pa.array(TEXTS))
    words = [(t or "").encode().split() for t in TEXTS]
    assert np.diff(starts).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    for width in (1, 2, 3, 5, 50):
        named = dict(zip((tuple(flat[i:i + width]) for i in range(len(flat) - width + 1)), W.window_hashes(hashes, width).tolist(), strict=True))
        assert len(set(named.values())) == len(named)
        first, owner = W.whole_windows(starts, width)
        assert list(zip(first, owner)) == [(starts[i] + k, i) for i, w in enumerate(words) for k in range(len(w) - width + 1)]


def test_token_ids_equal_those_of_whole_texts():
    encoder = TextEncoder(tokenizer_json())
    texts = [*TEXTS, "  ", "a \n b", "x\n\ny", "\n a", "a  ", "it's  a dog's   life", "a\u00a0 b", "tab\t b", "\x1c a \x1cb", "12 34  5\n6", " \n"]
    for _ in range(2):
        ids, starts = encoder.encode(pa.array(texts), end_id=7)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
            [*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
