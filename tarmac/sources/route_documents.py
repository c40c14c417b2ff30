"""Documents of the stored route collection, each one JSON object in a ``body`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

# Text fields of a route document, as the chart service reads them.
ROUTE_DOC_FIELDS = [
    "Origin_Airport", "Origin_City", "Origin_State", "Origin_Country",
    "Destination_Airport", "Destination_City", "Destination_State", "Destination_Country",
    "Airline Name",
]

# Spark's casts also take words such as ``Infinity`` and suffixes such as ``45d``.
_JSON_NUMBER = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"

_BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ROUTE_DOC_FIELDS]
                            + [T.StructField("delay", T.StringType())])


def read_route_documents(route_docs: DataFrame) -> DataFrame:
    """``doc_id``, the nine text fields and ``delay`` as a double.

    Missing fields are null.  ``delay`` is taken from a JSON number or a numeric string
    (``54``, ``"45"``, ``1.5``); null, absent or non-numeric values give null.
    """
    body = F.from_json("body", _BODY_SCHEMA)
    parsed = route_docs.select("doc_id", body.alias("b"))
    delay = F.trim(F.col("b.delay"))
    return parsed.select("doc_id", *[F.col("b").getField(f).alias(f) for f in ROUTE_DOC_FIELDS],
                         F.when(delay.rlike(_JSON_NUMBER), delay.try_cast("double")).alias("delay"))
