"""Answer airline lookup requests as they arrive.

Requests stream in from a folder of request files; each is joined (stream-static) with the
per-airline answer table built from the published origin delay collection, and answers are
appended to an output table.  The file sink's commit log in the checkpoint means a restart
neither drops nor repeats an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.operators.serving import first_origin_per_airline
from tarmac.schema import result_schema
from tarmac.sources.collections import read_collection
from tarmac.streaming.landing import MAX_FILE_AGE

REQUEST_SCHEMA = "request_id long, requested_at timestamp, airlineid string"


def answer_lookups(spark: SparkSession, requests_dir: str, schema: StructType | str, answers: DataFrame,
                   sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the lookup stream; ``answers`` has one row per airline (airline, origin, delay)."""
    requests = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(requests_dir)
    out = (requests.join(answers, requests["airlineid"] == answers["airline"], "inner")
           .select("request_id", "airlineid", "origin", "delay"))
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def answer_from_collection(spark: SparkSession, requests_dir: str, work: str) -> StreamingQuery:
    """Answer new requests from the origin delays that the nightly refresh published under ``work``.

    Answers are appended to ``<work>/answers``.  Run it again after a refresh to answer from the new collection.
    """
    published = read_collection(spark, f"{work}/collections", "airline_dep_delay", result_schema("airline", "origin"))
    return answer_lookups(spark, requests_dir, REQUEST_SCHEMA, first_origin_per_airline(published),
                          f"{work}/answers", f"{work}/answers-checkpoint")
