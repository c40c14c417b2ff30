"""Best-fit packing of tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.shared import own_columns, staged
from tarmac.llm.tokens import encoded_documents

#: Tokens that one task packs: some 16,000 sequences, of which only the last few stay partly empty.
TASK_TOKENS = 1 << 26
#: Bytes of ids in one Arrow batch.
BATCH_BYTES = 1 << 23


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the token ids of each document, in pieces of at most ``capacity``.

    Each text is encoded whole and followed by ``end_id``; a null text counts as empty.  Only documents longer
    than ``capacity`` are cut.  ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the
    document's ids before the piece.  ``tokenizer`` is the path of a tokenizer file on the executors.
    """
    id_type = docs.schema["doc_id"].dataType
    fields = pa.schema([("doc_id", to_arrow_type(id_type)), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)

        for doc_id, ids in encoded_documents(tokenizer, batches, end_id):
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            held += len(ids)
            if held > BATCH_BYTES:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids binary")


class OpenBins:
    """A bounded number of open sequences, found by their free space.

    Bit ``f`` of a bit set is on while an open sequence has ``f`` free tokens.  A piece goes where it leaves the
    least space.  When too many sequences are open, the fullest closes.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free_sizes, self.count, self.opened = 0, 0, 0
        self.bins: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        held = self.bins[free]
        number = held.pop()
        if not held:
            self.free_sizes ^= 1 << free
        self.count -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and the piece's offset in it."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            self.bins.setdefault(left, []).append(number)
            self.free_sizes |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
        return number, self.capacity - free


def pack(pieces: DataFrame, capacity: int = 4096, most_open: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``: where each piece lies.

    Only narrow rows should come in: they are written once, then dealt out at random into tasks of about
    ``TASK_TOKENS`` tokens.  Each task packs its pieces in one pass, largest id hash first, holding at most
    ``most_open`` open sequences.  Sequences are filled from 0 without gaps; their numbers are unique but not
    consecutive.  Pieces are never cut, and repeated rows are packed as often as they come, dealt out apart from each other.
    """
    columns = own_columns(pieces)
    pieces = staged(pieces.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("number")), "pieces")
    tokens = pieces.agg(F.sum("row.length")).first()[0] or 0
    tasks = -(-tokens // TASK_TOKENS) or 1

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        bins, base = OpenBins(capacity, most_open), TaskContext.get().partitionId() << 40
        for rows in batches:
            spots = [bins.place(n) for n in rows["length"].tolist()]
            yield rows.assign(sequence_id=[base + s for s, _ in spots], offset=[o for _, o in spots])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema["row"].dataType)
    dealt = F.xxhash64("row.doc_id", "row.piece", "number")
    return (pieces.repartition(tasks, dealt).sortWithinPartitions(dealt, "number").select("row.*")
            .mapInPandas(fill, f"{schema}, sequence_id long, offset long"))


def sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the packed sequences themselves, from ``token_pieces`` and where they lie.

    For tables with one row per document id.
    """
    spots = packed.select("doc_id", "piece", "sequence_id", "offset")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.join(spots, ["doc_id", "piece"]).groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids))
                    .alias("ids")))
