"""Token ids in compressed files: blocks split into byte planes, with an index of documents and chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.shared import small_or_not
from tarmac.llm.tokens import encoded_documents

#: Ids in a block; the last block of a chunk may be shorter.
BLOCK = 1 << 16
#: A chunk ends with the document that brings it to this many ids.
CHUNK = 1 << 20

_CHUNKS = ("file_no int, chunk_no long, n_ids long, doc_ids array<long>, doc_lengths array<long>,"
           " blocks array<array<binary>>")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of a block of ids, lowest byte first, each compressed with zstandard."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.ZstdCompressor(level=1).compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    raw = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the token ids of ``docs(doc_id, text)`` to the new folder ``path`` in ascending ``doc_id`` order.

    Each text is encoded whole and followed by ``end_id``; a null text counts as empty.  A file is a Parquet file
    whose rows are chunks: the blocks' compressed planes, and an index of the documents in the chunk.  So
    Spark commits whole files only, to any store it can write, and a lost task leaves nothing behind.  File
    numbers, and chunks within a file, follow the order of ids.  A document never spans chunks.  Null ids come first.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held: list[tuple[int | None, bytes]] = []
        size = made = 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            row = {"file_no": TaskContext.get().partitionId(), "chunk_no": made, "n_ids": len(ids),
                   "doc_ids": [i for i, _ in held], "doc_lengths": [len(x) // 4 for _, x in held],
                   "blocks": [to_planes(ids[at:at + BLOCK]) for at in range(0, len(ids), BLOCK)]}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("file_no", pa.int32()), ("chunk_no", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                            ("blocks", pa.list_(pa.list_(pa.binary())))])
        for doc_id, ids in encoded_documents(tokenizer, batches, end_id):
            held.append((doc_id, ids))
            size += len(ids) // 4
            if size >= CHUNK:
                yield chunk()
                held, size, made = [], 0, made + 1
        if held:
            yield chunk()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(chunks, _CHUNKS)
     .write.option("compression", "uncompressed").mode("errorifexists").parquet(path))


def chunk_index(files: DataFrame) -> DataFrame:
    """``(file_no, chunk_no, chunk_start)``: the number of ids in all files before each chunk.

    Files are added up first, so only one row per file meets in one task.
    """
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file_no").orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.groupBy("file_no").agg(F.sum("n_ids").alias("n"))
              .select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")))
    return (files.select("file_no", "chunk_no", "n_ids").join(starts, "file_no")
            .select("file_no", "chunk_no", (F.col("file_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
                    .alias("chunk_start")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document, read back from the files in ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_CHUNKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                chunk = b.slice(row, 1).to_pylist()[0]
                ids = np.concatenate([from_planes(x) for x in chunk["blocks"]]).tobytes()
                ends = np.cumsum(chunk["doc_lengths"])
                starts = ends - chunk["doc_lengths"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk["file_no"]] * n, pa.int32()), pa.array([chunk["chunk_no"]] * n, pa.int64()),
                    pa.array(chunk["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                    pa.array(chunk["doc_lengths"], pa.int64()),
                    pa.array([ids[4 * s:4 * e] for s, e in zip(starts, ends, strict=True)], pa.binary()),
                ], ["file_no", "chunk_no", "doc_id", "start", "n_tokens", "ids"])

    read = files.mapInArrow(
        documents, "file_no int, chunk_no long, doc_id long, start long, n_tokens long, ids binary")
    return (read.join(small_or_not(chunk_index(files)), ["file_no", "chunk_no"])
            .select("doc_id", (F.col("chunk_start") + F.col("start")).alias("start"), "n_tokens", "ids"))
