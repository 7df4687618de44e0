"""Reference SQL of the station health, antecedent rain and point-in-time jobs."""

from riskloom.plans.base_sql import _WS, date_sql, key_sql, num_sql, ts_sql, with_base
from riskloom.plans.explore_sql import _SPATIAL
from riskloom.plans.incremental_sql import _CURRENT, _LATEST_INCIDENTS

STATION_HEALTH_SQL = with_base("""
select t.variable, t.station_code, t.sensor_code, count(*) as n_rows,
  any_value(c.n_repeats) as n_repeats, count(*) filter (where ts is null) as n_bad_time,
  count(*) filter (where x is null) as n_bad_value, coalesce(any_value(g.n_corrected), 0) as n_corrected,
  count(*) filter (where ts is not null and x is not null) / count(*) as usable_share,
  min(ts) as first_ts, max(ts) as last_ts, any_value(g.longest) as longest_gap_days
from health_rows t
left join repeats c on c.variable = t.variable and c.station_code is not distinct from t.station_code
  and c.sensor_code is not distinct from t.sensor_code
left join gaps g on g.variable = t.variable and g.station_code is not distinct from t.station_code
  and g.sensor_code is not distinct from t.sensor_code
group by t.variable, t.station_code, t.sensor_code""", f"""
health_rows as (select variable, station_code, sensor_code, {ts_sql('observed_at')} as ts, {num_sql('value')} as x
                from raw_readings),
repeats as (
  select variable, station_code, sensor_code, sum(k - 1) as n_repeats
  from (select variable, station_code, sensor_code, count(*) as k from raw_readings
        group by variable, station_code, sensor_code, observed_at, value, unit, station_name, region, entity, lat, lon,
                 ingested_at) group by all),
stamps as (select variable, station_code, sensor_code, ts, count(distinct x) as versions from health_rows
           where ts is not null group by all),
gaps as (
  select variable, station_code, sensor_code, count(*) filter (where versions > 1) as n_corrected,
         max(epoch_us(ts) - epoch_us(before)) / 86400000000 as longest
  from (select *, lag(ts) over (partition by variable, station_code, sensor_code order by ts) as before from stamps)
  group by all)""".strip())

ANTECEDENT_RAIN_SQL = with_base("""
select i.report_id, i.entity, i.incident_type, i.occurred, s.source_entity, avg(g.rain) as rain_mm,
  coalesce(sum(g.n), 0) as n_readings, count(distinct g.station_code) as n_stations
from current_incidents i left join smap s on s.entity = i.entity left join gauges g on g.report_id = i.report_id
where i.authority in ('CAS', 'CDMB')
group by i.report_id, i.entity, i.incident_type, i.occurred, s.source_entity""", f"""
{_SPATIAL.strip()},
{_CURRENT.strip()},
{_LATEST_INCIDENTS.strip()},
gauges as (
  select i.report_id, c.station_code, c.sensor_code, sum(c.value) as rain, count(*) as n
  from current_incidents i join smap s on s.entity = i.entity
  join current c on c.variable = 'prec' and c.entity = s.source_entity and c.value >= 0
    and c.ts >= i.occurred - interval 7 day and c.ts < i.occurred
  group by all)""".strip())


def _side(name: str, source: str) -> str:
    return f"""
{name}_readings as (
  select * from ({source})
  qualify row_number() over (partition by variable, station_code, sensor_code, ts order by ingested_at desc,
    value desc, entity desc nulls last, lat desc nulls last, lon desc nulls last) = 1),
{name}_months as (
  select entity, cast(date_trunc('month', ts) as date) as period,
    {', '.join(f"avg(value) filter (where variable = '{v}') as {v}_mean, count(*) filter (where variable = '{v}') as {v}_n"
               for v in ('temp', 'prec', 'hum'))}
  from {name}_readings where entity is not null group by all)"""


POINT_IN_TIME_PANEL_SQL = with_base(f"""
select d.entity, d.period, coalesce(ik.n, 0) as incidents_known, coalesce(i.n, 0) as incidents_final,
  {', '.join(f"k.{v}_mean as {v}_mean_known, coalesce(k.{v}_n, 0) as {v}_n_known, f.{v}_mean as {v}_mean_final, "
             f"coalesce(f.{v}_n, 0) as {v}_n_final" for v in ('temp', 'prec', 'hum'))}
from dense d left join known_months k using (entity, period) left join final_months f using (entity, period)
left join known_incidents ik using (entity, period) left join final_incidents i using (entity, period)""", f"""
{_side('known', "select * from readings where ingested_at < date_trunc('month', ts) + interval 1 month").strip()},
{_side('final', 'select * from readings').strip()},
versions as (select report_id, updated_at, trim(upper(authority), {_WS}) as authority, {key_sql('entity')} as entity,
                    cast(date_trunc('month', {date_sql('occurred_at')}) as date) as month from incident_reports),
known_incidents as (
  select entity, period, count(*) as n from (
    select p.period, v.* from periods p join versions v on v.updated_at < p.period + interval 1 month
    qualify row_number() over (partition by p.period, v.report_id order by v.updated_at desc) = 1)
  where authority in ('CAS', 'CDMB') and month = period group by all),
final_incidents as (
  select entity, month as period, count(*) as n from (
    select * from versions qualify row_number() over (partition by report_id order by updated_at desc) = 1)
  where authority in ('CAS', 'CDMB') group by all)""".strip())
