"""Column -> Column helpers.  All are built-in Spark expressions (no Python UDFs)."""

from tarmac.functions.text import trim_key, render_key
from tarmac.functions.measures import (
    strict_int, na_to_zero, departure_measure, composite_delay, declared_composite_delay,
)
from tarmac.functions.calendar import month_name, weekday_name
from tarmac.functions.json import rows_to_json, json_number

__all__ = [
    "trim_key", "render_key", "strict_int", "na_to_zero", "departure_measure", "composite_delay",
    "declared_composite_delay", "month_name", "weekday_name", "rows_to_json", "json_number",
]
