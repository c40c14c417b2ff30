"""Row filters shared by the delay jobs.

Every job drops header rows (a record whose year field is exactly ``Year``, wherever it
occurs), rows with an empty required field (null counts as empty, ``NA`` counts as
present) and rows whose cancellation test fires.  The published jobs test the
cancellation *code* field for ``1``; ``cancel_col="cancelled"`` tests the flag instead.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def is_header(year: str = "year") -> Column:
    return F.col(year).eqNullSafe("Year")


def has_fields(cols: list[str]) -> Column:
    """True when every listed field is non-null and non-empty."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c) != "", F.lit(False)) for c in cols], F.lit(True))


def is_cancelled(cancel_col: str = "cancellation_code") -> Column:
    return F.col(cancel_col).eqNullSafe("1")


def drop_headers(flights: DataFrame) -> DataFrame:
    return flights.filter(~is_header())


def require_fields(flights: DataFrame, cols: list[str]) -> DataFrame:
    return flights.filter(has_fields(cols))


def drop_cancelled(flights: DataFrame, cancel_col: str = "cancellation_code") -> DataFrame:
    return flights.filter(~is_cancelled(cancel_col))


def counted(required: list[str], cancel_col: str = "cancellation_code") -> Column:
    """The full row test of one delay job: not a header, complete, not cancelled."""
    return ~is_header() & has_fields(required) & ~is_cancelled(cancel_col)
