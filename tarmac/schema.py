"""Column layouts of flight records, landed lines and delay results.

Flight records arrive as 29 comma-separated text fields in a fixed order (the public
airline on-time layout).  Every field is kept as text: the delay jobs tell the token
``NA`` apart from the empty string, so nothing is typed until a measure is computed.
"""

from pyspark.sql import types as T

# The 29 fields of a flight record, in file order.
FLIGHT_FIELDS = [
    "year", "month", "day_of_month", "day_of_week",
    "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "airline", "flight_num", "tail_num",
    "actual_elapsed_time", "crs_elapsed_time", "air_time",
    "arr_delay", "dep_delay", "origin", "destination",
    "distance", "taxi_in", "taxi_out",
    "cancelled", "cancellation_code", "diverted",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

# Delay fields that must parse as integers (or be NA) in a well-formed record.
DELAY_FIELDS = ["arr_delay", "dep_delay", "carrier_delay", "weather_delay", "nas_delay", "security_delay"]


def result_schema(*keys: str) -> T.StructType:
    """Schema of a saved delay result: string keys followed by an int delay."""
    return T.StructType([T.StructField(k, T.StringType(), True) for k in keys]
                        + [T.StructField("delay", T.IntegerType(), True)])
