"""Month and weekday names used as report keys (sorted as text, so April comes first)."""

from pyspark.sql import Column, functions as F

from tarmac.functions.measures import strict_int
from tarmac.functions.text import trim_key

# Calendar month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]

# Day names in ISO order: 1 = Monday ... 7 = Sunday.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _name_of(col: Column | str, names: list[str]) -> Column:
    n = strict_int(trim_key(F.col(col) if isinstance(col, str) else col), col if isinstance(col, str) else None)
    return F.coalesce(F.get(F.array(*[F.lit(x) for x in names]), n - 1), F.lit(""))


def month_name(col: Column | str = "month") -> Column:
    """1-12 give January..December, any other integer gives ""; a non-integer fails the job."""
    return _name_of(col, MONTH_NAMES)


def weekday_name(col: Column | str = "day_of_week") -> Column:
    """1-7 give Monday..Sunday, any other integer gives ""; a non-integer fails the job."""
    return _name_of(col, WEEKDAY_NAMES)
