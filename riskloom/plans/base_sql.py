"""Reference SQL (DuckDB dialect) for the shared first steps of the jobs.

Each job's SQL restatement is a top-level constant beside the job; they are
built from the common table expressions below, over views named after the
feeds (``temperature_obs``, ``rainfall_obs``, ``humidity_obs``,
``incident_reports``).  They restate what a job returns as plain SQL, written
independently of the DataFrame code, so tests can compare the two.
"""

from __future__ import annotations

from riskloom.functions.text import WHITESPACE

_WS = "'" + WHITESPACE.replace("'", "''") + "'"

NUMBER_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
TS_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?'"
DATE_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?'"


def key_sql(x: str) -> str:
    return f"trim(upper(strip_accents({x})), {_WS})"


def num_sql(x: str) -> str:
    return (f"case when regexp_full_match(trim({x}, {_WS}), {NUMBER_RE}) "
            f"then cast(trim({x}, {_WS}) as double) end")


def ts_sql(x: str) -> str:
    return (f"case when regexp_full_match({x}, {TS_RE}) "
            f"then try_cast(replace({x}, 'T', ' ') as timestamp) end")


def date_sql(x: str) -> str:
    return (f"case when regexp_full_match({x}, {DATE_RE}, 's') "
            f"then try_cast(substr({x}, 1, 10) as date) end")


def type_sql(x: str) -> str:
    return f"upper(regexp_replace(trim({x}, {_WS}), '[' || {_WS} || ']+', ' ', 'g'))"


CTES = f"""
raw_readings as (
  select 'temp' as variable, * from temperature_obs
  union all by name select 'prec' as variable, * from rainfall_obs
  union all by name select 'hum' as variable, * from humidity_obs
),
scoped_readings as (
  select * from (select *, {ts_sql('observed_at')} as _ts from raw_readings where region = 'MONTEVERDE')
  where _ts >= timestamp '2020-01-01 00:00:00' and _ts < timestamp '2025-01-01 00:00:00'
),
typed_readings as (
  select variable, station_code, sensor_code, _ts as ts, {num_sql('value')} as value,
         {key_sql('entity')} as entity, {num_sql('lat')} as lat, {num_sql('lon')} as lon, ingested_at
  from scoped_readings
),
readings as (select * from typed_readings where ts is not null and value is not null),
scoped_incidents as (
  select * replace (trim(upper(authority), {_WS}) as authority) from incident_reports
  where trim(upper(authority), {_WS}) in ('CAS', 'CDMB')
),
typed_incidents as (
  select report_id, authority, {date_sql('occurred_at')} as occurred, {key_sql('entity')} as entity,
         {type_sql('incident_type')} as incident_type,
         coalesce({num_sql('families_affected')}, 0) as families_affected,
         coalesce({num_sql('homes_destroyed')}, 0) as homes_destroyed,
         coalesce({num_sql('homes_damaged')}, 0) as homes_damaged,
         coalesce({num_sql('injured')}, 0) as injured,
         coalesce({num_sql('deaths')}, 0) as deaths,
         {num_sql('lat')} as lat, {num_sql('lon')} as lon, updated_at
  from scoped_incidents
),
incidents as (
  select report_id, authority, occurred, entity, incident_type, families_affected, homes_destroyed,
         homes_damaged, injured, deaths,
         families_affected + 5 * homes_destroyed + 2 * homes_damaged + 10 * injured + 50 * deaths as severity,
         lat, lon, updated_at
  from typed_incidents
),
entity_stats as (
  select variable, cast(date_trunc('month', ts) as date) as period, entity, avg(value) as mean,
         stddev_samp(value) as std, min(value) as min, max(value) as max, count(*) as n
  from readings where entity is not null group by all
),
region_stats as (
  select variable, cast(date_trunc('month', ts) as date) as period, avg(value) as mean,
         stddev_samp(value) as std, min(value) as min, max(value) as max, count(*) as n
  from readings group by all
),
periods as (select distinct cast(date_trunc('month', ts) as date) as period from readings),
panel_entities as (
  select entity from readings where entity is not null
  union select entity from incidents where entity is not null
),
incident_months as (
  select entity, cast(date_trunc('month', occurred) as date) as period, count(*) as n_incidents
  from incidents where entity is not null and occurred is not null group by all
),
dense as (
  select e.entity, p.period, coalesce(i.n_incidents, 0) as n_incidents,
         case when coalesce(i.n_incidents, 0) > 0 then 1 else 0 end as label
  from panel_entities e cross join periods p
  left join incident_months i on i.entity = e.entity and i.period = p.period
),
panel as (
  select d.*,
    coalesce(t.mean, rt.mean) as temp_mean, coalesce(t.std, rt.std) as temp_std,
    coalesce(t.min, rt.min) as temp_min, coalesce(t.max, rt.max) as temp_max, t.n as temp_n,
    coalesce(p.mean, rp.mean) as prec_mean, coalesce(p.std, rp.std) as prec_std,
    coalesce(p.min, rp.min) as prec_min, coalesce(p.max, rp.max) as prec_max, p.n as prec_n,
    coalesce(h.mean, rh.mean) as hum_mean, coalesce(h.std, rh.std) as hum_std,
    coalesce(h.min, rh.min) as hum_min, coalesce(h.max, rh.max) as hum_max, h.n as hum_n
  from dense d
  left join entity_stats t on t.variable = 'temp' and t.entity = d.entity and t.period = d.period
  left join region_stats rt on rt.variable = 'temp' and rt.period = d.period
  left join entity_stats p on p.variable = 'prec' and p.entity = d.entity and p.period = d.period
  left join region_stats rp on rp.variable = 'prec' and rp.period = d.period
  left join entity_stats h on h.variable = 'hum' and h.entity = d.entity and h.period = d.period
  left join region_stats rh on rh.variable = 'hum' and rh.period = d.period
)
"""


def with_base(select: str, extra_ctes: str = "") -> str:
    """A full query: the shared CTEs, optional further CTEs, then ``select``."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"with {CTES.strip()}{more}\n{select}"
