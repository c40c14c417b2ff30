"""Distributional summaries of delays: approximate quantiles, distinct routes, a linear fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tarmac.functions import departure_measure, trim_key
from tarmac.operators.cleaning import counted, is_cancelled, is_header
from tarmac.operators.reports import report_specs


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per airline: exact flight count and approximate median and 90th percentile delay.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the shuffle carries
    one sketch per airline and task; its rank error is at most ``1/accuracy`` of the count.
    """
    rows = flights.filter(counted(list(report_specs()["origin"].required)))
    m = departure_measure("dep_delay")
    q = F.percentile_approx(m, [0.5, 0.9], accuracy)
    return (rows.groupBy("airline")
            .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
            .select("airline", "flights", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"))
            .orderBy("airline"))


def approx_distinct_routes(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airline: exact counted rows and the approximate number of distinct directed routes.

    A HyperLogLog++ sketch per airline (relative standard deviation ``rsd``) merges across
    tasks, so no airline's routes are ever gathered in one place.
    """
    rows = flights.filter(counted(list(report_specs()["route"].required)))
    route = F.concat_ws("\u0000", "origin", "destination")
    return (rows.groupBy("airline")
            .agg(F.count(F.lit(1)).alias("flights"), F.approx_count_distinct(route, rsd).alias("routes"))
            .orderBy("airline"))


def arrival_delay_fit(flights: DataFrame) -> DataFrame:
    """Per airline: least-squares line ``arr_delay = intercept + slope * dep_delay``.

    The fit needs only five sums per airline; they are kept exact (decimal) so that the
    normal equations do not lose precision, and the slope is null when every departure
    delay is the same.
    """
    x = trim_key("dep_delay").try_cast("int")
    y = trim_key("arr_delay").try_cast("int")
    used = flights.filter(~is_header() & ~is_cancelled()).select("airline", x.alias("x"), y.alias("y"))
    used = used.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    d = "decimal(38,0)"
    sums = used.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("x").cast(d)).alias("sx"), F.sum(F.col("y").cast(d)).alias("sy"),
        F.sum((F.col("x").cast("bigint") * F.col("x")).cast(d)).alias("sxx"),
        F.sum((F.col("x").cast("bigint") * F.col("y")).cast(d)).alias("sxy"))
    n = F.col("n").cast(d)
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    slope = F.when(den != 0, num.cast("double") / den.cast("double"))
    mean_y = F.col("sy").cast("double") / F.col("n")
    mean_x = F.col("sx").cast("double") / F.col("n")
    intercept = F.when(den != 0, mean_y - slope * mean_x).otherwise(mean_y)
    return (sums.select("airline", F.col("n").alias("flights"), slope.alias("slope"), intercept.alias("intercept"))
            .orderBy("airline"))
