"""What timetables and delays do to each other: aircraft rotations, missed connections, unusual days, hourly delays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tarmac.functions.text import trim_key
from tarmac.operators.cleaning import is_header
from tarmac.operators.landing import date_of, flight_date, utc_date
from tarmac.operators.reports import truncated_mean

#: Minutes from which a flight counts as late.
LATE_FROM = 15
DAY = 24 * 60
#: Stands for the time of a flight without a recorded delay: no connection is reached from it, nor, negative, to it.
NEVER = 1 << 61


def whole(name: str) -> Column:
    """A text field as an integer; null if it is none."""
    return trim_key(name).try_cast("int")


def clock_minutes(name: str) -> Column:
    """Minutes after midnight of a clock time ``hhmm`` from 0 to 2400; null if the field holds none."""
    return minutes_of(whole(name))


def minutes_of(time: Column) -> Column:
    """``clock_minutes`` of a time given as an integer."""
    return F.when(time.between(0, 2400) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100).cast("int")


def row_marks(flights: DataFrame) -> list[Column]:
    """Two hashes that only equal rows share; null and empty fields differ."""
    fields = [F.coalesce(f"`{c}`", F.lit("\x00null")) for c in flights.columns]
    return [F.xxhash64(F.lit(k), *fields).alias(f"mark{k}") for k in (1, 2)]


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Per aircraft and day, its chains of flights that each leave from where the one before landed.

    Counts the flights of a chain that arrived late with another flight to follow, and those whose next flight left late too.
    Repeated rows count once.  Flights of one aircraft with the same scheduled departure contradict each other and are left out,
    as are cancelled and diverted flights and those without a usable aircraft, airport, date or departure time.  All flights of
    an aircraft's day meet in one task, which is sorted once.
    """
    flown = ~trim_key("cancelled").eqNullSafe("1") & ~trim_key("diverted").eqNullSafe("1")
    rows = (flights.where(flown).select(
        trim_key("tail_num").alias("tail_num"), flight_date().alias("flight_date"), whole("crs_dep_time").alias("start"),
        trim_key("origin").alias("origin"), trim_key("destination").alias("destination"), whole("arr_delay").alias("arrival"),
        whole("dep_delay").alias("departure"), *row_marks(flights))
        .where("tail_num NOT IN ('', 'NA', '0') AND origin != '' AND destination != ''"
               " AND flight_date IS NOT NULL AND start IS NOT NULL"))
    day = Window.partitionBy("tail_num", "flight_date")
    slot = Window.partitionBy("tail_num", "flight_date", "start")
    once = rows.select("*", F.row_number().over(slot.orderBy("mark1", "mark2")).alias("copy"), *(
        (F.min(m).over(slot) == F.max(m).over(slot)).alias(f"same_{m}") for m in ("mark1", "mark2"))).where(
        "copy = 1 AND same_mark1 AND same_mark2")
    in_order = day.orderBy("start")
    follows = F.lead("origin").over(in_order) == F.col("destination")
    late = (F.col("arrival") >= LATE_FROM) & follows
    chained = once.select(
        "*", (~F.col("origin").eqNullSafe(F.lag("destination").over(in_order))).cast("int").alias("opens"), late.alias("late"),
        (late & (F.lead("departure").over(in_order) >= LATE_FROM)).alias("again"))
    return (chained.withColumn("rotation", F.sum("opens").over(in_order)).groupBy("tail_num", "flight_date", "rotation")
            .agg(F.min("start").alias("start_time"), F.min_by("origin", "start").alias("first_airport"),
                 F.max_by("destination", "start").alias("last_airport"), F.count("*").alias("flights"),
                 F.count_if("late").alias("late_arrivals"), F.count_if("again").alias("late_again"))
            .drop("rotation"))


def counts_from(values: np.ndarray, first: np.ndarray, last: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each k, how many of ``values[first[k]:last[k]]`` are at least ``least[k]``.

    The values are dealt out by each bit of their ranks, zeros first, and the ranges move along; no range is looked through.
    """
    ranked = np.unique(values)
    ranks, least = np.searchsorted(ranked, values), np.searchsorted(ranked, least)
    found = np.zeros(len(first), np.int64)
    for bit in reversed(range(len(ranked).bit_length())):
        ones, high = (ranks >> bit & 1) == 1, (least >> bit & 1) == 1
        before = np.append(0, np.cumsum(ones))
        ones_first, ones_last, zeros = before[first], before[last], len(ranks) - before[-1]
        found += np.where(high, 0, ones_last - ones_first)
        first = np.where(high, zeros + ones_first, first - ones_first)
        last = np.where(high, zeros + ones_last, last - ones_last)
        ranks = np.concatenate([ranks[~ones], ranks[ones]])
    return found + last - first


def connection_counts(events: pa.Table, shortest: int, longest: int) -> pa.Table:
    """``(airline, airport, connections, made)`` for each group of ``events``; a group begins where ``opens`` is set."""
    opens, leaves, due, really = (events.column(c).to_numpy() for c in ("opens", "leaves", "due", "really"))
    other = events.column("other").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    group = np.cumsum(opens)
    span = due.max() - due.min() + longest + 1

    def met(key: np.ndarray) -> np.ndarray:
        """Per arrival: departures of the same key in time by the timetable, and those of them really reached."""
        place = key * span + due - due.min()
        order = np.flatnonzero(leaves)[np.argsort(place[leaves])]
        first = np.searchsorted(place[order], place[~leaves] + shortest)
        last = np.searchsorted(place[order], place[~leaves] + longest, side="right")
        return np.stack([last - first, counts_from(really[order], first, last, really[~leaves] + shortest)])

    counts = np.zeros((2, len(due)), np.int64)
    counts[:, ~leaves] = met(group) - met(group * (other.max() + 1) + other)  # without those that lead back
    starts = np.flatnonzero(opens)
    connections, made = np.add.reduceat(counts, starts, axis=1)
    return events.select(["airline", "airport"]).take(pa.array(starts)).append_column(
        "connections", pa.array(connections)).append_column("made", pa.array(made))


def timed_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airline and airport: scheduled connections from ``shortest`` to ``longest`` minutes, and how many are missed.

    A connection is missed if delays leave less than ``shortest`` minutes, or if either flight has no delay recorded, as
    cancelled ones.  It never leads back to where the first flight came from.  Repeated rows count once.

    Arrivals meet departures by airline, airport and day; an arrival late in the day looks at the next one too.  There
    connections are counted from sorted times, never listed, so a timetable twice as dense takes only about twice the time.
    """
    # The generator keeps the fields parsed once for each row.
    parsed = flights.select(F.explode(F.array(F.struct(
        *(trim_key(c).alias(c) for c in ("airline", "origin", "destination")),
        *(whole(c).alias(c) for c in ("year", "month", "day_of_month", "crs_dep_time", "crs_arr_time", "arr_delay", "dep_delay")),
        *row_marks(flights)))).alias("row")).select("row.*").where("airline != '' AND origin != '' AND destination != ''").distinct()
    day = F.unix_date(date_of(F.col("year"), F.col("month"), F.col("day_of_month"))).cast("long") * DAY
    leaves, lands = minutes_of(F.col("crs_dep_time")), minutes_of(F.col("crs_arr_time"))
    legs = parsed.select(
        "airline", "origin", "destination", (day + leaves).alias("leaves"),
        (day + lands + F.when(lands < leaves, DAY).otherwise(0)).alias("lands"), "arr_delay", "dep_delay")

    def event(day: Column, is_departure: bool, airport: str, other: str, time: str, delay: str) -> Column:
        due, never = F.col(time) - day * DAY, -NEVER if is_departure else NEVER
        return F.struct(F.col(airport).alias("airport"), day.alias("day"), F.lit(is_departure).alias("leaves"), due.alias("due"),
                        F.coalesce(due + F.col(delay), F.lit(never)).alias("really"), F.col(other).alias("other"))

    days = F.sequence(F.floor((F.col("lands") + shortest) / DAY), F.floor((F.col("lands") + longest) / DAY))
    # Flights without a date or time have no list of events, so none of them comes up.
    events = legs.select("airline", F.explode(F.when(F.col("leaves").isNotNull(), F.concat(
        F.array(event(F.floor(F.col("leaves") / DAY), True, "origin", "destination", "leaves", "dep_delay")),
        F.transform(days, lambda d: event(d, False, "destination", "origin", "lands", "arr_delay"))))).alias("event"))
    group = Window.partitionBy("airline", "airport", "day").orderBy("leaves")
    in_groups = events.select("airline", "event.*").select(
        (F.row_number().over(group) == 1).alias("opens"), "airline", "airport", "leaves", "due", "really", "other")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            starts = np.flatnonzero(batch.column("opens").to_numpy(zero_copy_only=False))
            if len(starts):
                # The last group of a batch may go on in the next one.
                whole_groups = pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
                if len(whole_groups):
                    yield from connection_counts(whole_groups, shortest, longest).to_batches()
                held, batch = [], batch.slice(starts[-1])
            held.append(batch)
        if held:
            yield from connection_counts(pa.Table.from_batches(held), shortest, longest).to_batches()

    return (in_groups.mapInArrow(counted, "airline string, airport string, connections long, made long")
            .groupBy("airline", "airport").agg(F.sum("connections").alias("connections"), F.sum("made").alias("made"))
            .where("connections > 0")
            .select("airline", "airport", "connections", (F.col("connections") - F.col("made")).alias("missed"))
            .withColumn("missed_rate", F.col("missed") / F.col("connections")))


def median_of(values: Column) -> Column:
    """Median of an array of numbers; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def unusual_days(flights: DataFrame, days: int = 28, least_days: int = 14, spreads: int = 5) -> DataFrame:
    """Days on which an airport's mean departure delay was far above what was usual in the ``days`` days before.

    Usual is the median of those days, and the spread the median distance from it; a day stands out if it lies over
    ``spreads`` spreads above, given at least ``least_days`` days to compare with.  Flights are summed up per airport and day
    first, so the window only ever holds days.
    """
    daily = (flights.select(trim_key("origin").alias("airport"), flight_date().alias("flight_date"), whole("dep_delay").alias("late"))
             .where("airport != '' AND flight_date IS NOT NULL AND late IS NOT NULL")
             .groupBy("airport", "flight_date").agg(F.count("*").alias("flights"), F.sum("late").alias("total"))
             .select("airport", "flight_date", "flights", truncated_mean("total", "flights").alias("delay")))
    recent = Window.partitionBy("airport").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    return (daily.withColumn("recent", F.collect_list("delay").over(recent)).where(F.size("recent") >= least_days)
            .withColumn("usual_delay", median_of(F.col("recent")))
            .withColumn("spread", median_of(F.transform("recent", lambda d: F.abs(d - F.col("usual_delay")))))
            .where(F.col("delay") > F.col("usual_delay") + spreads * F.col("spread")).drop("recent"))


def hourly_sums(records: DataFrame, late_after: int = 60) -> DataFrame:
    """``(airport, flight_date, hour, late, flights, delay_sum)`` of flight records with ``landed_at``; sums of disjoint sets add up.

    ``late`` tells records that landed more than ``late_after`` days after their flight from those that came in time.
    """
    minutes = clock_minutes("crs_dep_time")
    return (records.where(~is_header()).select(
        trim_key("origin").alias("airport"), flight_date().alias("flight_date"),
        F.when(minutes < DAY, F.floor(minutes / 60)).cast("int").alias("hour"), whole("dep_delay").alias("delay"),
        (F.datediff(utc_date("landed_at"), flight_date()) > late_after).alias("late"))
        .where("airport != ''").dropna(subset=["flight_date", "hour", "delay"])
        .groupBy("airport", "flight_date", "hour", "late").agg(F.count("*").alias("flights"), F.sum("delay").alias("delay_sum")))
