"""JSON rendering of documents and chart payloads."""

from pyspark.sql import Column, DataFrame, functions as F


def rows_to_json(df: DataFrame, column: str = "json") -> DataFrame:
    """One compact JSON object per row, fields in column order, nulls written as ``null``."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(column))


def json_number(col: Column | str) -> Column:
    """A double as JSON number text: whole values without a fraction, null and non-numbers as ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    # Doubles from 2**53 up are all whole, and may be beyond 64-bit integers.
    large = F.abs(c) >= F.lit(2.0 ** 53)
    integral = c == F.floor(c)
    return (F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit("null"))
             .when(large, F.format_string("%.0f", c))
             .when(integral, c.cast("bigint").cast("string"))
             .otherwise(c.cast("string")))
