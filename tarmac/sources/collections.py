"""Document collections: one folder of JSON Lines documents per collection.

Publishing replaces a collection's contents, so rerunning a publish leaves the same
documents rather than duplicates.  ``fmt`` selects another Spark data source (for example
a document-database connector) where one is installed; JSON is the default.  Such sources get
the collection's name as the option ``collection`` too, since they may not take it from the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def publish_collection(df: DataFrame, target: str, name: str, fmt: str = "json", **options) -> None:
    """Replace collection ``name`` under ``target`` with one document per row."""
    (df.write.mode("overwrite").format(fmt).options(**{"collection": name} | options)
       .save(f"{target.rstrip('/')}/{name}"))


def publish_collections(results: dict[str, DataFrame], target: str, fmt: str = "json", **options) -> None:
    """Publish several results, each as its own collection."""
    for name, df in results.items():
        publish_collection(df, target, name, fmt, **options)


def read_collection(spark: SparkSession, target: str, name: str, schema: StructType,
                    fmt: str = "json", **options) -> DataFrame:
    """A whole collection with a declared schema; fields absent from a document are null."""
    return (spark.read.schema(schema).format(fmt).options(**{"collection": name} | options)
            .load(f"{target.rstrip('/')}/{name}"))
