"""Per-flight delay measures.

The delay jobs read delay fields as text and treat the token ``NA`` as zero.  A row whose
measure is ``NA`` still counts toward the mean.  Anything else that has to be read must be
an integer (surrounding spaces allowed); otherwise the job fails, by design, rather than
averaging a guess.
"""

from pyspark.sql import Column, functions as F

from tarmac.functions.text import trim_key


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: Column | str, what: str | None = None) -> Column:
    """Parse text as a 32-bit integer or fail the job (independent of the ANSI setting).

    The error names the field rather than quoting the value: a constant message keeps the
    generated code of wide projections small enough to be compiled by the JVM.
    """
    c = _c(col)
    name = what or (col if isinstance(col, str) else "a delay field")
    return F.coalesce(c.try_cast("int"), F.raise_error(F.lit(f"{name} holds a value that is not an integer")).cast("int"))


def na_to_zero(value: Column | str, guard: Column | str | None = None) -> Column:
    """0 when ``guard`` (default: the value itself) is exactly ``NA``, else the value as an int."""
    v = _c(value)
    g = v if guard is None else _c(guard)
    return F.when(g.eqNullSafe("NA"), F.lit(0)).otherwise(strict_int(v, value if isinstance(value, str) else None))


def departure_measure(dep_delay: Column | str = "dep_delay") -> Column:
    """Departure delay in minutes; ``NA`` (after trimming) counts as 0, early flights stay negative."""
    t = trim_key(_c(dep_delay))
    return F.when(t.eqNullSafe("NA"), F.lit(0)).otherwise(strict_int(t, "dep_delay"))


def composite_delay(aligned: bool = False) -> Column:
    """Six-term delay score summed per flight.

    As published, each of the last three cause terms is guarded by the *next* field's ``NA``
    test (nas guards weather, security guards nas, late-aircraft guards security) and the
    late-aircraft minutes are never added.  The same lateness is counted by several terms,
    so the value is a score rather than minutes.  ``aligned=True`` guards every cause by
    itself and adds all five causes (see :func:`declared_composite_delay`).
    """
    if aligned:
        return declared_composite_delay()
    terms = [na_to_zero("arr_delay"), na_to_zero("dep_delay"), na_to_zero("carrier_delay"),
             na_to_zero("weather_delay", "nas_delay"),
             na_to_zero("nas_delay", "security_delay"),
             na_to_zero("security_delay", "late_aircraft_delay")]
    return _sum64(terms)


def declared_composite_delay() -> Column:
    """Arrival + departure + all five delay causes, each guarded by its own ``NA`` test."""
    terms = ["arr_delay", "dep_delay", "carrier_delay", "weather_delay", "nas_delay",
             "security_delay", "late_aircraft_delay"]
    return _sum64([na_to_zero(t) for t in terms])


def _sum64(terms: list[Column]) -> Column:
    total = terms[0].cast("bigint")
    for t in terms[1:]:
        total = total + t.cast("bigint")
    return total
