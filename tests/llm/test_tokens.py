"""Packing and token files against the plain tokenizer."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import packing, token_files

from .conftest import ODD_TEXTS


def plain_ids(tokenizer, text):
    return np.array([*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 1], "<u4")


@pytest.fixture(scope="module")
def pieces(odd_docs, tokenizer):
    return packing.token_pieces(odd_docs, tokenizer, capacity=256)


def test_pieces_hold_each_documents_ids(pieces, tokenizer):
    rows = pieces.orderBy("doc_id", "piece").collect()
    for i, text in enumerate(ODD_TEXTS):
        own = [r for r in rows if r.doc_id == i]
        assert b"".join(bytes(r.ids) for r in own) == plain_ids(tokenizer, text).tobytes()
        assert [r.length for r in own[:-1]] == [256] * (len(own) - 1)
        assert [r.start for r in own] == [256 * k for k in range(len(own))]


def test_sequences_are_gapless_and_full(pieces):
    packed = packing.pack(pieces.drop("ids"), capacity=256).collect()
    by = {}
    for r in packed:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spots in by.values():
        end = 0
        for offset, length in sorted(spots):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by) <= -(-sum(r.length for r in packed) // 256) + 1


def test_built_sequences_hold_the_ids(pieces):
    packed = packing.pack(pieces.drop("ids"), capacity=256)
    built = packing.sequences(pieces, packed).collect()
    assert sum(len(r.ids) for r in built) == 4 * sum(r.length for r in packed.collect())


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenBins(capacity=10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # sequence 2 has least space and closes
    assert bins.place(2) == (1, 7)  # the tightest of those still open
    assert bins.place(4) == (0, 6)


def test_token_files_round_trip(spark, odd_docs, tokenizer, tmp_dir):
    path = f"{tmp_dir}/tokens"
    token_files.write_token_files(odd_docs, path, tokenizer)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in enumerate(ODD_TEXTS):
        ids = plain_ids(tokenizer, text)
        assert (rows[i].start, rows[i].n_tokens, crc32(rows[i].ids)) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint64).astype("<u4")
    assert np.array_equal(token_files.from_planes(token_files.to_planes(ids)), ids)


def test_empty_table(spark, odd_docs, tokenizer, tmp_dir):
    none = odd_docs.limit(0)
    assert packing.pack(packing.token_pieces(none, tokenizer)).count() == 0
    token_files.write_token_files(none, f"{tmp_dir}/none", tokenizer)
    assert token_files.read_token_files(spark, f"{tmp_dir}/none").count() == 0
