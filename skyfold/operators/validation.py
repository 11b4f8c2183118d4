"""Flight record validation.

Each profile is one ordered chain of ``when`` tests evaluated per row inside
whole-stage code generation; ``reject_reason`` is the name of the first failed
test, or null for a sound row. No profile needs more than one pass.

Profiles:

* ``standard``    the rules every fare job uses.
* ``basic``       the stricter format rules of the cheapest-carrier report,
                  without the early accept and without a fare check.
* ``regression``  ``standard`` plus non-null air time and distance.
* ``connections`` ``standard`` without the fare, plus the date, carrier, airport
                  code, four-digit time, distance and air time checks that the
                  connection jobs need.
* ``prediction``  the field checks of the delay models.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.clock import clock_minutes, epoch_day, is_four_digits, span

# Numeric airport fields of both ends: id, sequence id, market id, state FIPS, area code.
AIRPORT_NUMBERS = (
    "origin_airport_id", "origin_seq_id", "origin_market_id", "origin_fips", "origin_wac",
    "dest_airport_id", "dest_seq_id", "dest_market_id", "dest_fips", "dest_wac",
)
# The airport numbers that must be positive under the standard rules (area codes are not tested).
POSITIVE_NUMBERS = (
    "origin_airport_id", "origin_seq_id", "origin_market_id", "origin_fips",
    "dest_airport_id", "dest_seq_id", "dest_market_id", "dest_fips",
)
# Airport code, city, state and state name of both ends: must be non-empty.
AIRPORT_NAMES = (
    "origin", "origin_city", "origin_state", "origin_state_name",
    "dest", "dest_city", "dest_state", "dest_state_name",
)
ARRIVAL_FIGURES = ("arr_delay", "arr_delay_new", "arr_del15", "actual_elapsed")

PROFILES = ("standard", "basic", "regression", "connections", "prediction")


def _any(conds) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _all(conds) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _null_any(cols) -> Column:
    return _any([F.col(c).isNull() for c in cols])


def _empty(c: str) -> Column:
    return F.col(c).isNull() | (F.length(F.col(c)) == 0)


def _airport_code(c: str) -> Column:
    return F.coalesce(F.col(c).rlike("^[A-Za-z0-9]{3}\\z"), F.lit(False))


_TERMS = ("_v_crs_dep", "_v_crs_arr", "_v_dep", "_v_arr")


def _with_terms(flights: DataFrame) -> DataFrame:
    """Add the clock minutes the rules share as columns, computed once per row.

    They are produced by ``inline`` over a one-element array: a filter on the
    verdict cannot be pushed below that generator, so the optimizer does not
    substitute each term's parsing expression into every rule that uses it.
    """
    terms = F.struct(clock_minutes("crs_dep_time").alias("_v_crs_dep"),
                     clock_minutes("crs_arr_time").alias("_v_crs_arr"),
                     clock_minutes("dep_time").alias("_v_dep"),
                     clock_minutes("arr_time").alias("_v_arr"))
    return flights.select("*", F.inline(F.array(terms)))


class _Terms:
    """Derived per-row terms shared by the rule chains (columns of :func:`_with_terms`)."""

    def __init__(self) -> None:
        self.crs_dep = F.col("_v_crs_dep")
        self.crs_arr = F.col("_v_crs_arr")
        self.dep = F.col("_v_dep")
        self.arr = F.col("_v_arr")
        self.tz_offset = span(self.crs_dep, self.crs_arr) - F.col("crs_elapsed")
        self.actual_span = span(self.dep, self.arr)


def _post_accept_rules(t: _Terms) -> list[tuple[str, Column]]:
    """Rules tested only when both actual times are present."""
    return [
        ("sched_zero", (t.crs_dep == 0) & (t.crs_arr == 0)),
        ("tz_offset", t.tz_offset % 60 != 0),
        ("ids", _any([F.col(c) <= 0 for c in POSITIVE_NUMBERS])),
        ("names", _any([_empty(c) for c in AIRPORT_NAMES])),
    ]


def _flown_rules(t: _Terms) -> list[tuple[str, Column]]:
    """Rules for flights that were not cancelled."""
    flown = F.col("cancelled") != 1
    arr_delay, arr_new = F.col("arr_delay"), F.col("arr_delay_new")
    return [
        ("missing_actual", flown & (t.dep.isNull() | t.arr.isNull() | _null_any(ARRIVAL_FIGURES))),
        ("elapsed", flown & (t.actual_span - F.col("actual_elapsed") != t.tz_offset)),
        ("delay_new", flown & (((arr_delay > 0) & (arr_new != arr_delay))
                               | ((arr_delay < 0) & (arr_new != 0)))),
        ("del15", flown & (arr_new >= 15) & (F.col("arr_del15") != 1)),
    ]


#: Rules, a test that ends them early with a sound verdict, and the rules after it.
_Rules = tuple[list[tuple[str, Column]], Column | None, list[tuple[str, Column]]]


def _chain(pre: list[tuple[str, Column]], accept: Column | None,
           post: list[tuple[str, Column]]) -> Column:
    """Ordered rule chain; ``accept`` ends it early with a sound verdict."""
    expr = None
    steps: list[tuple[str | None, Column]] = list(pre)
    if accept is not None:
        steps.append((None, accept))
    steps.extend(post)
    for reason, cond in steps:
        value = F.lit(reason).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("string"))


def reject_reason(profile: str = "standard") -> Column:
    """The first failed rule of ``profile``, null when sound; to be evaluated on
    rows that carry the columns of :func:`_with_terms`."""
    return _chain(*_rules(profile))


def _rules(profile: str) -> _Rules:
    if profile not in PROFILES:
        raise ValueError(f"unknown validation profile {profile!r}; expected one of {PROFILES}")
    t = _Terms()
    early_accept = F.col("dep_time").isNull() | F.col("arr_time").isNull()
    sched = ("sched_time", t.crs_dep.isNull() | t.crs_arr.isNull())

    if profile == "basic":
        four = _all([is_four_digits("crs_dep_time"), is_four_digits("crs_arr_time")])
        zero = (F.col("crs_dep_time") == "0000") | (F.col("crs_arr_time") == "0000")
        pre = [
            ("sched_time", ~four | zero),
            ("missing", _null_any(("crs_elapsed", "cancelled") + AIRPORT_NUMBERS)),
            ("tz_offset", t.tz_offset % 60 != 0),
            ("ids", _any([F.col(c) <= 0 for c in AIRPORT_NUMBERS])),
            ("names", _any([_empty(c) for c in AIRPORT_NAMES])),
        ]
        return pre, None, []

    if profile == "prediction":
        required = ("year", "month", "day_of_week", "dep_delay", "crs_elapsed", "cancelled",
                    "air_time", "distance") + AIRPORT_NUMBERS
        date_len = F.length("fl_date")
        pre = [
            ("missing", _null_any(required)),
            ("sched_time", ~(is_four_digits("crs_dep_time") & is_four_digits("crs_arr_time"))),
            ("format", F.col("fl_date").isNull() | (date_len < 8) | (date_len > 10)
             | _empty("carrier") | ~_airport_code("origin") | ~_airport_code("dest")),
        ]
        return pre, early_accept, _post_accept_rules(t)

    required = ["year", "month", "price", "crs_elapsed", "cancelled", *AIRPORT_NUMBERS]
    extra: list[tuple[str, Column]] = []
    if profile == "connections":
        required.remove("price")
        required.append("distance")
        extra = [
            ("format", epoch_day("fl_date").isNull() | _empty("carrier")
             | ~_airport_code("origin") | ~_airport_code("dest")
             | ~(is_four_digits("crs_dep_time") & is_four_digits("crs_arr_time"))),
            ("missing", (F.col("cancelled") != 1) & F.col("air_time").isNull()),
        ]
    elif profile == "regression":
        required += ["air_time", "distance"]
    pre = [("missing", _null_any(required)), sched] + extra
    return pre, early_accept, _post_accept_rules(t) + _flown_rules(t)


def validate_flights(flights: DataFrame, profile: str = "standard",
                     column: str = "reject_reason") -> DataFrame:
    """All rows with a ``reject_reason`` column (null for sound rows)."""
    return (_with_terms(flights).withColumn(column, reject_reason(profile))
            .drop(*_TERMS))


def sound_flights(flights: DataFrame, profile: str = "standard") -> DataFrame:
    """Only the rows that pass ``profile``; repeats are kept.

    Each rule is a filter of its own rather than a part of one long expression. Those on plain
    columns run in the scan, before any clock time is parsed, and the code generated for the rest
    stays small enough to be compiled.
    """
    pre, accept, post = _rules(profile)
    sound = [~F.coalesce(failed, F.lit(False)) for _, failed in pre]
    sound += [accept | ~F.coalesce(failed, F.lit(False)) for _, failed in post]
    return _with_terms(flights).filter(_all(sound)).drop(*_TERMS)


def validity_counts(validated: DataFrame) -> DataFrame:
    """One row: ``n_corrupt`` and ``n_valid`` of a validated table."""
    return validated.agg(
        F.count_if(F.col("reject_reason").isNotNull()).cast("bigint").alias("n_corrupt"),
        F.count_if(F.col("reject_reason").isNull()).cast("bigint").alias("n_valid"),
    )


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """Corrupt rows per first failed rule."""
    return (validated.filter(F.col("reject_reason").isNotNull())
            .groupBy(F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("n")))


def require_fields(df: DataFrame, cols) -> DataFrame:
    """Rows whose listed fields are all non-null and non-empty (spaces count as present)."""
    return df.filter(_all([F.col(c).isNotNull() & (F.length(F.col(c).cast("string")) > 0)
                           for c in cols]))
