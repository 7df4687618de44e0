"""Reference SQL of the neighbour check, the rain triggers and the feature drift."""

from riskloom.plans.base_sql import with_base
from riskloom.plans.incremental_sql import _CURRENT, _LATEST_INCIDENTS
from riskloom.plans.modeling_sql import _MODEL, FEATURE_NAMES

NEIGHBOUR_CHECK_SQL = with_base("""
select variable, station_code, period, mean, n_neighbours, expected, mean - expected as difference,
  case when expected is not null then case when s > 0 then (mean - expected - m) / s else 0 end end as z,
  coalesce(abs((mean - expected - m) / nullif(s, 0)) > 3, false) as suspect
from (select *, avg(mean - expected) over w as m, stddev_samp(mean - expected) over w as s from compared
      window w as (partition by variable, station_code))""", f"""
{_CURRENT.strip()},
station_months as (select variable, station_code, cast(date_trunc('month', ts) as date) as period, avg(value) as mean
                   from current group by all),
spots as (select variable, station_code, radians(avg(lat)) as lat, radians(avg(lon)) as lon from current
          where lat is not null and lon is not null group by all),
near as (
  select a.variable, a.station_code, b.station_code as other from spots a join spots b
    on a.variable = b.variable and a.station_code is distinct from b.station_code
  where 2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
                                      + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) < 100),
compared as (
  select s.variable, s.station_code, s.period, any_value(s.mean) as mean, count(o.mean) as n_neighbours, avg(o.mean) as expected
  from station_months s
  left join near n on n.variable = s.variable and n.station_code is not distinct from s.station_code
  left join station_months o on o.variable = n.variable and o.station_code is not distinct from n.other and o.period = s.period
  group by s.variable, s.station_code, s.period)""".strip())

RAIN_TRIGGERS_SQL = with_base("""
select window_days, incident_type, t as threshold_mm, n_days, hits, struck - hits as misses, warned - hits as false_alarms,
  2 * hits / (struck + warned) as f1
from tried qualify row_number() over (partition by window_days, incident_type order by 2 * hits / (struck + warned) desc, t) = 1""", f"""
{_CURRENT.strip()},
{_LATEST_INCIDENTS.strip()},
rain as (select entity, station_code, sensor_code, cast(ts as date) as date, value from current
         where variable = 'prec' and value >= 0 and entity is not null),
calendar as (select distinct w as window_days, entity, date + cast(i as integer) as day
             from rain, (values (1), (3), (7)) ws(w), range(1, 8) r(i) where i <= w),
gauge_totals as (
  select c.window_days, c.entity, c.day, station_code, sensor_code, sum(value) as rain
  from calendar c join rain r on r.entity = c.entity and r.date >= c.day - cast(c.window_days as integer) and r.date < c.day group by all),
totals as (select window_days, entity, day, round(avg(rain), 6) as total from gauge_totals group by all),
strikes as (select distinct entity, incident_type, occurred as day from current_incidents
            where authority in ('CAS', 'CDMB') and entity is not null and incident_type is not null and occurred is not null),
struck_days as (select t.*, s.incident_type from totals t join strikes s using (entity, day)),
limits as (select distinct window_days, total as t from totals),
warned_days as (select window_days, total as t, sum(count(*)) over (partition by window_days order by total desc) as warned,
                       sum(count(*)) over (partition by window_days) as n_days from totals group by window_days, total),
tried as (
  select l.window_days, d.incident_type, l.t, any_value(w.n_days) as n_days, any_value(w.warned) as warned,
         count(*) filter (where d.total >= l.t) as hits, count(*) as struck
  from limits l join struck_days d on d.window_days = l.window_days
  join warned_days w on w.window_days = l.window_days and w.t = l.t group by l.window_days, d.incident_type, l.t)""".strip())

_CALENDAR = ("month", "year", "month_sin", "month_cos", "rainy_season")
_VALUES = ", ".join(f"{{'feature': '{c}', 'x': round(cast({c} as double), 6)}}" for c in FEATURE_NAMES if c not in _CALENDAR)

FEATURE_DRIFT_SQL = _MODEL.rstrip() + f""",
long as (select period, period < cutoff as train, unnest([{_VALUES}]) as v from m, cut),
then_rows as (select t.period, l.v.feature as feature, l.v.x as x
              from (select distinct period from long where not train) t
              join long l on l.train and month(l.period) = month(t.period)),
now_rows as (select period, v.feature as feature, v.x as x from long where not train),
shares as (select period, feature, avg(case when x is null then 1 else 0 end) as missing, count(x) as n from now_rows group by all),
then_shares as (select period, feature, avg(case when x is null then 1 else 0 end) as missing, count(x) as n from then_rows group by all),
marks as (select distinct * from (select * from now_rows union all select * from then_rows) where x is not null),
apart as (
  select k.period, k.feature, k.x,
    (select count(*) from now_rows r where r.period = k.period and r.feature = k.feature and r.x <= k.x) as now_upto,
    (select count(*) from then_rows r where r.period = k.period and r.feature = k.feature and r.x <= k.x) as then_upto
  from marks k)
select s.period, s.feature, t.missing as missing_train, s.missing as missing_now,
  max(abs(a.now_upto / nullif(s.n, 0) - a.then_upto / nullif(t.n, 0))) as ks
from shares s left join then_shares t using (period, feature) left join apart a using (period, feature)
group by s.period, s.feature, t.missing, s.missing"""
