"""Token ids of texts, quickly and exactly as the tokenizer gives them.

A byte-level BPE tokenizer splits a text into short pieces first and encodes
each on its own, so a piece always gets the same ids. The same words return
over and over in a corpus; their ids are kept and only new pieces go through
the tokenizer. Texts that spell out an added token, such as an end mark, go
through it whole, as it looks for these before it splits.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: White space and some letters as the tokenizer's own splitting has them.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"

#: Chunks begin and end where the tokenizer splits too, whatever follows.
CHUNKS = re.compile(
    rf" ?[{LETTER}]+(?=[ .,;:!?\n|]|\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: Kept chunks per worker process; all are dropped when there are more.
KEPT_CHUNKS = 1_000_000

#: Texts that are encoded together.
TEXTS_AT_ONCE = 256


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._kept: dict[str, bytes] = {}
        self.vocabulary = self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes, four per token, with no special tokens added."""
        chunked = [[t] if any(a in t for a in self._added) else CHUNKS.findall(t) for t in texts]
        if len(self._kept) > KEPT_CHUNKS:
            self._kept.clear()
        kept = self._kept
        new = list(set().union(*chunked).difference(kept))
        for chunk, coded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            kept[chunk] = np.array(coded.ids, "<u4").tobytes()
        return [b"".join(map(kept.__getitem__, chunks)) for chunks in chunked]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker process's encoder for a tokenizer file."""
    return Encoder(path)


def encoded_documents(batches: Iterable[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids as bytes with ``end_id`` at the end) of each row, in order."""
    coder, end = encoder(path), end_id.to_bytes(4, "little")
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            texts = [t or "" for t in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), coder.encode(texts)):
                yield doc_id, ids + end
