"""Landing: copy every line of each file dropped into a folder into rolled text files.

The source is Spark's file stream source, which reads each new file once, line by line, and splits large files over many
tasks.  Each micro-batch is written to a folder of its own, named after the batch, so a batch that a stop cut off is written
again in place and every line lands exactly once.  Lines are split on ``\\n`` only; one trailing carriage return is removed
when a line lands.  Consumed files can be moved to an archive folder, so that the drop folder holds only what is new.

Spark's line reader leaves out a byte-order mark at the start of a file.  Landing keeps every line exactly as dropped, so the mark
is put back: a file that is longer than the lines read from it had one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.lines import strip_cr
from tarmac.session import work_root

# Roll limits of landed files: 50,000,000 lines or about 256 MiB, never by time.
ROLL_LINES = 50_000_000
ROLL_BYTES = 256 * 1024 * 1024

# Files moved into a watched folder keep their old modification times.  Spark ignores files much
# older than the newest one seen; this age is beyond any real delay, so that none is ignored.
MAX_FILE_AGE = "36500d"


def roll_records(mean_line_bytes: float) -> int:
    """Lines per landed file so that a file stays near the byte limit."""
    return max(1, min(ROLL_LINES, int(ROLL_BYTES / max(1, mean_line_bytes))))


def watch_directory(spark: SparkSession, source: str, archive: str | None = None,
                    max_files_per_trigger: int | None = None, schema: str | None = None) -> DataFrame:
    """A stream of the lines (``value``) of every new file under ``source``.

    ``schema`` may name columns that the folders' names hold (``landed_at=...``) after ``value string``.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.schema(schema) if schema else reader).load(source)


def _placed(lines: DataFrame) -> DataFrame:
    """Lines with the file they come from, its size in bytes, and where the part of it that one task reads begins."""
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
                        F.col("_metadata.file_block_start").alias("part"))


def _file_sizes(numbered: DataFrame) -> DataFrame:
    """Per file: its size, the bytes and number of the lines read from it, and the ``row`` of its first line."""
    return numbered.groupBy("file").agg(
        F.max("size").alias("size"), F.sum(F.octet_length("value") + 1).alias("bytes"), F.count("*").alias("lines"),
        F.min(F.when(F.col("part") == 0, F.col("row"))).alias("row"))


def _with_marks(numbered: DataFrame, files: DataFrame) -> DataFrame:
    """The lines (``value``), each marked file's first one with its byte-order mark.

    Such a file has three bytes more than its lines, or two if its last line has no line break.  One row per
    marked file is all that is broadcast.
    """
    marked = files.where(F.col("size") - F.col("bytes") >= 2).select("row", F.lit("\ufeff").alias("mark"))
    return numbered.join(F.broadcast(marked), "row", "left").select(
        F.concat(F.coalesce("mark", F.lit("")), "value").alias("value"))


def land_lines(lines: DataFrame, landing: str, checkpoint: str, max_records: int | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Write the lines of a watched folder to text files under ``landing``, one folder per micro-batch.

    Files roll at ``max_records`` lines, by default at the limits above given the batch's mean line length.
    """
    work_root(lines.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("row", F.monotonically_increasing_id())
        files = _file_sizes(numbered).checkpoint()
        size, count = files.agg(F.sum("bytes"), F.sum("lines")).first()
        if count:
            (_with_marks(numbered, files).select(strip_cr("value").alias("value")).write.mode("overwrite")
             .option("lineSep", "\n").option("maxRecordsPerFile", str(max_records or roll_records(size / count)))
             .text(f"{landing}/batch={batch_id}"))

    writer = _placed(lines).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def land_new_files(spark: SparkSession, source: str, landing: str, checkpoint: str,
                   archive: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Land every file now in ``source`` that was not landed before, move it to ``archive`` if given, then stop.

    Spark moves a batch's files when the next batch begins.  So an empty file of our own follows the last batch, and goes again.
    """
    def run() -> bool:
        query = land_lines(watch_directory(spark, source, archive, max_files_per_trigger), landing, checkpoint)
        query.awaitTermination()
        return any(p.numInputRows for p in query.recentProgress)

    if run() and archive:
        last = spark._jvm.org.apache.hadoop.fs.Path(source, f"end-{uuid.uuid4().hex}")
        files = last.getFileSystem(spark._jsc.hadoopConfiguration())
        files.create(last).close()
        run()
        files.delete(last, False)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed line (``value``) exactly as it landed; large files are split over many tasks."""
    numbered = (_placed(spark.read.option("lineSep", "\n").text(landing))
                .withColumn("row", F.monotonically_increasing_id()))
    return _with_marks(numbered, _file_sizes(numbered))
