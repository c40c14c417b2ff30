"""Token ids of whole texts by a tokenizer file, with the ids of each word kept for reuse."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Words and word parts kept in memory with their ids; when full, they are dropped and learnt again.
KEPT = 400_000

#: Lower-case Latin letters, then ASCII symbols other than the apostrophe, which begins contractions.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder(dict):
    """Ids of each word as little-endian unsigned 32-bit integers.

    For tokenizers whose tokens never hold white space, as ``word_bpe_49k.json``: a text's ids are those of its
    words one after another.  Words of plain letters and symbols go straight to the tokenizer's merge
    model, letters and symbols apart, as the tokenizer itself splits them; all other words go through the
    whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.merge = self.whole.model.tokenize
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.parts: dict[str, bytes] = {"": b""}

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            seen = part if part.isascii() else self.as_bytes(part)[0][0]
            ids = self.parts[part] = np.array([t.id for t in self.merge(seen)], "<u4").tobytes()
        return ids

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word.lower())
        if plain:
            ids = self.part(plain[1]) + self.part(plain[2])
        else:
            ids = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > KEPT:
            self.clear()
        if len(self.parts) > KEPT:
            self.parts = {"": b""}
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def encoded_documents(path: str, batches: Iterable[pa.RecordBatch], end_id: int) -> Iterator[tuple]:
    """``(doc_id, ids)`` for each row of Arrow batches of ``(doc_id, text)``; ``end_id`` follows each text's ids."""
    encoder, end = WordEncoder(path), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            yield doc_id, encoder.encode(text.as_py()) + end
