"""Reference SQL (DuckDB dialect) for the flight rules, shared by the SQL
statements that state what the flight jobs return.

Each constant is a complete ``SELECT`` over the ``flights`` relation that adds
clock minutes, spans, ``tz_offset`` and ``reject_reason``; query statements wrap
it in a ``WITH`` clause.
"""

from __future__ import annotations


def clock_sql(col: str) -> str:
    """Minutes after midnight of an ``hhmm`` text, null unless 1 to 4 ASCII digits."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,4}}') THEN "
            f"(CAST({col} AS INTEGER) // 100) * 60 + CAST({col} AS INTEGER) % 100 END")


def span_sql(start: str, end: str) -> str:
    return f"CASE WHEN {end} - {start} > 0 THEN {end} - {start} ELSE {end} - {start} + 1440 END"


AIRPORT_NUMBERS_SQL = ("origin_airport_id", "origin_seq_id", "origin_market_id", "origin_fips",
                       "origin_wac", "dest_airport_id", "dest_seq_id", "dest_market_id",
                       "dest_fips", "dest_wac")
POSITIVE_SQL = ("origin_airport_id", "origin_seq_id", "origin_market_id", "origin_fips",
                "dest_airport_id", "dest_seq_id", "dest_market_id", "dest_fips")
NAMES_SQL = ("origin", "origin_city", "origin_state", "origin_state_name",
             "dest", "dest_city", "dest_state", "dest_state_name")


def _any_null(cols) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


def _any_empty(cols) -> str:
    return " OR ".join(f"coalesce(length({c}), 0) = 0" for c in cols)


def _any_not_positive(cols) -> str:
    return " OR ".join(f"{c} <= 0" for c in cols)


TIMED_FLIGHTS_SQL = f"""
SELECT *,
  {span_sql('crs_dep_min', 'crs_arr_min')} AS sched_span,
  {span_sql('dep_min', 'arr_min')} AS actual_span,
  {span_sql('crs_dep_min', 'crs_arr_min')} - crs_elapsed AS tz_offset
FROM (
  SELECT *,
    {clock_sql('crs_dep_time')} AS crs_dep_min,
    {clock_sql('dep_time')} AS dep_min,
    {clock_sql('crs_arr_time')} AS crs_arr_min,
    {clock_sql('arr_time')} AS arr_min
  FROM flights
) clocked
"""

_FLOWN_RULES_SQL = """
    WHEN cancelled <> 1 AND (dep_min IS NULL OR arr_min IS NULL OR arr_delay IS NULL
         OR arr_delay_new IS NULL OR arr_del15 IS NULL OR actual_elapsed IS NULL) THEN 'missing_actual'
    WHEN cancelled <> 1 AND actual_span - actual_elapsed <> tz_offset THEN 'elapsed'
    WHEN cancelled <> 1 AND ((arr_delay > 0 AND arr_delay_new <> arr_delay)
         OR (arr_delay < 0 AND arr_delay_new <> 0)) THEN 'delay_new'
    WHEN cancelled <> 1 AND arr_delay_new >= 15 AND arr_del15 <> 1 THEN 'del15'
"""

_POST_ACCEPT_SQL = f"""
    WHEN crs_dep_min = 0 AND crs_arr_min = 0 THEN 'sched_zero'
    WHEN tz_offset % 60 <> 0 THEN 'tz_offset'
    WHEN {_any_not_positive(POSITIVE_SQL)} THEN 'ids'
    WHEN {_any_empty(NAMES_SQL)} THEN 'names'
"""

STANDARD_FLIGHTS_SQL = f"""
SELECT *, CASE
    WHEN {_any_null(('year', 'month', 'price', 'crs_elapsed', 'cancelled') + AIRPORT_NUMBERS_SQL)} THEN 'missing'
    WHEN crs_dep_min IS NULL OR crs_arr_min IS NULL THEN 'sched_time'
    WHEN dep_time IS NULL OR arr_time IS NULL THEN NULL
    {_POST_ACCEPT_SQL}
    {_FLOWN_RULES_SQL}
  END AS reject_reason
FROM ({TIMED_FLIGHTS_SQL}) timed
"""

_ALNUM3 = "coalesce(regexp_full_match({c}, '[A-Za-z0-9]{{3}}'), false)"
_FOUR = "coalesce(regexp_full_match({c}, '[0-9]{{4}}'), false)"

CONNECTION_FLIGHTS_SQL = f"""
SELECT *, CASE
    WHEN {_any_null(('year', 'month', 'crs_elapsed', 'cancelled', 'distance') + AIRPORT_NUMBERS_SQL)} THEN 'missing'
    WHEN crs_dep_min IS NULL OR crs_arr_min IS NULL THEN 'sched_time'
    WHEN NOT coalesce(regexp_full_match(fl_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
         OR try_strptime(fl_date, '%Y-%m-%d') IS NULL
         OR coalesce(length(carrier), 0) = 0
         OR NOT {_ALNUM3.format(c='origin')} OR NOT {_ALNUM3.format(c='dest')}
         OR NOT {_FOUR.format(c='crs_dep_time')} OR NOT {_FOUR.format(c='crs_arr_time')} THEN 'format'
    WHEN cancelled <> 1 AND air_time IS NULL THEN 'missing'
    WHEN dep_time IS NULL OR arr_time IS NULL THEN NULL
    {_POST_ACCEPT_SQL}
    {_FLOWN_RULES_SQL}
  END AS reject_reason
FROM ({TIMED_FLIGHTS_SQL}) timed
"""

PREDICTION_FLIGHTS_SQL = f"""
SELECT *, CASE
    WHEN {_any_null(('year', 'month', 'day_of_week', 'dep_delay', 'crs_elapsed', 'cancelled', 'air_time', 'distance') + AIRPORT_NUMBERS_SQL)} THEN 'missing'
    WHEN NOT {_FOUR.format(c='crs_dep_time')} OR NOT {_FOUR.format(c='crs_arr_time')} THEN 'sched_time'
    WHEN fl_date IS NULL OR length(fl_date) < 8 OR length(fl_date) > 10
         OR coalesce(length(carrier), 0) = 0
         OR NOT {_ALNUM3.format(c='origin')} OR NOT {_ALNUM3.format(c='dest')} THEN 'format'
    WHEN dep_time IS NULL OR arr_time IS NULL THEN NULL
    {_POST_ACCEPT_SQL}
  END AS reject_reason
FROM ({TIMED_FLIGHTS_SQL}) timed
"""

BASIC_FLIGHTS_SQL = f"""
SELECT *, CASE
    WHEN NOT {_FOUR.format(c='crs_dep_time')} OR NOT {_FOUR.format(c='crs_arr_time')}
         OR crs_dep_time = '0000' OR crs_arr_time = '0000' THEN 'sched_time'
    WHEN {_any_null(('crs_elapsed', 'cancelled') + AIRPORT_NUMBERS_SQL)} THEN 'missing'
    WHEN tz_offset % 60 <> 0 THEN 'tz_offset'
    WHEN {_any_not_positive(AIRPORT_NUMBERS_SQL)} THEN 'ids'
    WHEN {_any_empty(NAMES_SQL)} THEN 'names'
  END AS reject_reason
FROM ({TIMED_FLIGHTS_SQL}) timed
"""

SOUND_FLIGHTS_SQL = f"SELECT * FROM ({STANDARD_FLIGHTS_SQL}) v WHERE reject_reason IS NULL"

ACTIVE_SOUND_FLIGHTS_SQL = f"""
SELECT s.* FROM ({SOUND_FLIGHTS_SQL}) s
WHERE s.carrier IN (SELECT carrier FROM ({SOUND_FLIGHTS_SQL}) a WHERE a.year = 2015)
"""
