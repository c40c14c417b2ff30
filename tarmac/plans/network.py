"""Route network jobs: best two-leg connections, fewest legs, connected parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import network, reports as R
from tarmac.plans.reports import ROUTE_DELAY_SQL as _ROUTE
from tarmac.session import run_folder, stage
from tarmac.sources.tables import read_table


def _routes(spark: SparkSession, sf_dir: str, out: str) -> DataFrame:
    flights = read_table(spark, sf_dir, "flights")
    return stage(R.delay_report(flights, "route", ordered=False), f"{out}/routes")


def two_leg_best_connection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline and airport pair: the via airport with the smallest summed route delay."""
    out = run_folder(spark, "two_leg_best_connection")
    return network.two_leg_best_connection(_routes(spark, sf_dir, out))


def airport_min_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fewest legs between every pair of airports connected by routes."""
    out = run_folder(spark, "airport_min_legs")
    return network.airport_min_legs(_routes(spark, sf_dir, out), out)


def route_network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connected parts of the route network, labelled by their smallest airport."""
    out = run_folder(spark, "route_network_components")
    return network.route_network_components(_routes(spark, sf_dir, out), out)


# DuckDB statement of the best two-leg connections over a ``flights`` view (test oracle).

TWO_LEG_BEST_CONNECTION_SQL = (
    "WITH r AS (" + _ROUTE + ")\n"
    "SELECT x.airline, x.origin, y.destination, min_by(x.destination, (CAST(x.delay AS BIGINT) + y.delay, x.destination)) AS via,"
    " min(CAST(x.delay AS BIGINT) + y.delay) AS total_delay"
    " FROM r x JOIN r y ON x.airline = y.airline AND x.destination = y.origin"
    " WHERE x.origin <> x.destination AND y.origin <> y.destination AND x.origin <> y.destination"
    " GROUP BY x.airline, x.origin, y.destination")
