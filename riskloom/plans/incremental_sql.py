"""Reference SQL of the incremental jobs: the same results computed in one pass over all versions."""

from riskloom.plans.base_sql import _WS, date_sql, key_sql, num_sql, type_sql, with_base

_CURRENT = """
current as (
  select * from readings
  qualify row_number() over (partition by variable, station_code, sensor_code, ts
                             order by ingested_at desc, value desc, entity desc nulls last,
                                      lat desc nulls last, lon desc nulls last) = 1
)"""

READING_UPSERT_SQL = with_base("select * from current", _CURRENT.strip())

READING_STREAM_MONTHLY_SQL = with_base("""
select variable, cast(date_trunc('month', ts) as date) as period, entity, avg(value) as mean,
       stddev_samp(value) as std, min(value) as min, max(value) as max, count(*) as n
from current where entity is not null group by all""", _CURRENT.strip())

STREAM_ANOMALY_FLAGS_SQL = with_base("""
select c.variable, c.station_code, c.sensor_code, c.ts, c.value, c.entity,
  case when m.s > 0 then (c.value - m.m) / m.s else 0 end as z,
  abs(case when m.s > 0 then (c.value - m.m) / m.s else 0 end) > 3 as is_anomaly
from current c left join (select variable, entity, avg(value) as m, stddev_samp(value) as s from current
                          where entity is not null group by all) m
  on m.variable = c.variable and m.entity = c.entity""", _CURRENT.strip())

_LATEST_INCIDENTS = f"""
latest as (
  select * from incident_reports
  qualify row_number() over (partition by report_id order by updated_at desc) = 1
),
current_incidents as (
  select report_id, trim(upper(authority), {_WS}) as authority, {date_sql('occurred_at')} as occurred,
    {key_sql('entity')} as entity, {type_sql('incident_type')} as incident_type,
    coalesce({num_sql('families_affected')}, 0) as families_affected,
    coalesce({num_sql('homes_destroyed')}, 0) as homes_destroyed,
    coalesce({num_sql('homes_damaged')}, 0) as homes_damaged,
    coalesce({num_sql('injured')}, 0) as injured, coalesce({num_sql('deaths')}, 0) as deaths,
    {num_sql('lat')} as lat, {num_sql('lon')} as lon, updated_at
  from latest
)"""

INCIDENT_UPSERT_SQL = with_base("""
select report_id, authority, occurred, entity, incident_type, families_affected, homes_destroyed, homes_damaged,
  injured, deaths,
  families_affected + 5 * homes_destroyed + 2 * homes_damaged + 10 * injured + 50 * deaths as severity,
  lat, lon, updated_at
from current_incidents""", _LATEST_INCIDENTS.strip())

INCIDENT_STREAM_COUNTS_SQL = with_base("""
select entity, cast(date_trunc('month', occurred) as date) as period, count(*) as n_incidents
from current_incidents
where authority in ('CAS', 'CDMB') and entity is not null and occurred is not null group by all""",
                                       _LATEST_INCIDENTS.strip())
