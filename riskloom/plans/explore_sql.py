"""Reference SQL of the exploration jobs (see :mod:`riskloom.plans.base_sql`)."""

from riskloom.plans.base_sql import with_base

_SPATIAL = """
measured as (select distinct entity from readings where entity is not null),
var_pos as (
  select variable, entity, avg(lat) as vlat, avg(lon) as vlon from readings
  where entity is not null and lat is not null and lon is not null group by all
),
centroids as (
  select p.entity, avg(vlat) as lat, avg(vlon) as lon, cast(count(*) as integer) as n_variables,
         (select count(distinct station_code) from readings r where r.entity = p.entity
            and r.lat is not null and r.lon is not null) as n_stations
  from var_pos p group by p.entity
),
places as (
  select entity, avg(lat) as lat, avg(lon) as lon from incidents
  where entity is not null and lat is not null and lon is not null
    and entity not in (select entity from measured) group by entity
),
pairs as (
  select * from (
    select p.entity, c.entity as target_entity,
      2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(c.lat - p.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2)))) as distance_km
    from places p, centroids c)
  where distance_km < 100
),
nearest as (
  select entity, arg_min(target_entity, (distance_km, target_entity)) as near_entity, min(distance_km) as near_km
  from pairs group by entity
),
smap as (
  select e.entity,
    case when m.entity is not null then 'direct' when n.entity is not null then 'nearby' else 'regional' end as tier,
    case when m.entity is not null then e.entity when n.entity is not null then n.near_entity end as source_entity,
    case when m.entity is not null then 0.0 when n.entity is not null then round(n.near_km, 1) end as distance_km
  from (select distinct entity from incidents where entity is not null) e
  left join measured m on m.entity = e.entity left join nearest n on n.entity = e.entity
),
enriched as (
  select i.report_id, i.entity, i.incident_type, cast(date_trunc('month', i.occurred) as date) as period,
    s.tier as map_tier, s.source_entity, s.distance_km,
    coalesce(t.mean, rt.mean) as temp_mean, coalesce(t.std, rt.std) as temp_std,
    coalesce(t.min, rt.min) as temp_min, coalesce(t.max, rt.max) as temp_max, t.n as temp_n,
    case when t.n is not null then s.tier when coalesce(t.mean, rt.mean) is not null then 'regional'
         else 'no_data' end as temp_tier,
    coalesce(p.mean, rp.mean) as prec_mean, coalesce(p.std, rp.std) as prec_std,
    coalesce(p.min, rp.min) as prec_min, coalesce(p.max, rp.max) as prec_max, p.n as prec_n,
    case when p.n is not null then s.tier when coalesce(p.mean, rp.mean) is not null then 'regional'
         else 'no_data' end as prec_tier,
    coalesce(h.mean, rh.mean) as hum_mean, coalesce(h.std, rh.std) as hum_std,
    coalesce(h.min, rh.min) as hum_min, coalesce(h.max, rh.max) as hum_max, h.n as hum_n,
    case when h.n is not null then s.tier when coalesce(h.mean, rh.mean) is not null then 'regional'
         else 'no_data' end as hum_tier
  from incidents i left join smap s on s.entity = i.entity
  left join entity_stats t on t.variable = 'temp' and t.entity = s.source_entity
       and t.period = cast(date_trunc('month', i.occurred) as date)
  left join region_stats rt on rt.variable = 'temp' and rt.period = cast(date_trunc('month', i.occurred) as date)
  left join entity_stats p on p.variable = 'prec' and p.entity = s.source_entity
       and p.period = cast(date_trunc('month', i.occurred) as date)
  left join region_stats rp on rp.variable = 'prec' and rp.period = cast(date_trunc('month', i.occurred) as date)
  left join entity_stats h on h.variable = 'hum' and h.entity = s.source_entity
       and h.period = cast(date_trunc('month', i.occurred) as date)
  left join region_stats rh on rh.variable = 'hum' and rh.period = cast(date_trunc('month', i.occurred) as date)
),
top_types as (
  select incident_type from incidents where incident_type is not null
  group by incident_type order by count(*) desc, incident_type limit 5
)
"""


def _q(select: str) -> str:
    return with_base(select, _SPATIAL.strip())


STATION_CENTROIDS_SQL = _q("select * from centroids")
PAIR_DISTANCES_SQL = _q("select * from pairs")
STATION_MAP_SQL = _q("select * from smap")
NEARBY_LISTING_SQL = _q("""
select tier, cast(row_number() over (partition by tier order by
         case when tier = 'nearby' then distance_km end nulls last, entity) as integer) as pos,
       entity, source_entity, distance_km
from smap where tier in ('nearby', 'regional')""")
STATION_COVERAGE_SQL = _q("""
select has_station, count(*) as n, count(*) / sum(count(*)) over () as share from (
  select coalesce(entity in (select entity from measured), false) as has_station from incidents) group by all""")
COVERAGE_FLAGS_SQL = _q("""
select t.entity, t.n_incidents,
  exists (select 1 from readings r where r.entity = t.entity and r.variable = 'temp') as has_temp,
  exists (select 1 from readings r where r.entity = t.entity and r.variable = 'prec') as has_prec,
  exists (select 1 from readings r where r.entity = t.entity and r.variable = 'hum') as has_hum
from (select entity, count(*) as n_incidents from incidents where entity is not null
      group by entity order by n_incidents desc, entity limit 15) t""")
COVERED_ENTITIES_SQL = _q("""
select distinct entity from incidents where entity is not null and entity in (select entity from measured)""")
UNCOVERED_ENTITIES_SQL = _q("""
select distinct entity from incidents where entity is not null and entity not in (select entity from measured)""")
KEY_UNIVERSE_SQL = _q("""
select entity, entity in (select entity from measured) as in_readings,
  entity in (select entity from incidents where entity is not null) as in_incidents,
  (select count(distinct date_trunc('month', ts)) from readings r where r.entity = u.entity) as n_periods
from (select entity from measured union select entity from incidents where entity is not null) u""")
INCIDENT_ENRICHMENT_SQL = _q("select * from enriched")
MATCH_COVERAGE_SQL = _q("""
select variable, tier, n_incidents, n_incidents / sum(n_incidents) over (partition by variable) as share,
       n_entities, with_mean
from (select variable, tier, count(*) as n_incidents, count(distinct entity) as n_entities,
             avg(case when mean is not null then 1.0 else 0.0 end) as with_mean
      from (select 'temp' as variable, temp_tier as tier, temp_mean as mean, entity from enriched
            union all select 'prec', prec_tier, prec_mean, entity from enriched
            union all select 'hum', hum_tier, hum_mean, entity from enriched) group by all)""")


def _ranked(field: str, source: str) -> str:
    return (f"select '{field}' as field, {field} as value, count(*) as n, "
            f"cast(row_number() over (order by count(*) desc, {field}) as integer) as rank "
            f"from {source} where {field} is not null group by {field}")


CATEGORY_COUNTS_SQL = _q(" union all ".join(
    [_ranked(f, "incidents") for f in ("authority", "incident_type", "entity")] + [_ranked("tier", "smap")]))


def _top(field: str, k: int) -> str:
    return (f"select '{field}' as field, cast(row_number() over (order by count(*) desc, {field}) as integer) as rank,"
            f" {field} as value, count(*) as n from incidents where {field} is not null group by {field} "
            f"order by n desc, value limit {k}")


TOP_CATEGORIES_SQL = with_base(f"select * from ({_top('entity', 15)}) union all select * from ({_top('incident_type', 5)})")
SEASONALITY_SQL = with_base("""
select 'month' as grain, cast(month(occurred) as integer) as bucket, count(*) as n
from incidents where occurred is not null group by all
union all
select 'year', cast(year(occurred) as integer), count(*) from incidents where occurred is not null group by all""")
TYPE_MONTH_CROSSTAB_SQL = with_base("""
select m.month, t.incident_type, count(i.report_id) as n from
  (select distinct cast(month(occurred) as integer) as month from incidents
   where occurred is not null and incident_type is not null) m
  cross join (select incident_type from incidents where occurred is not null and incident_type is not null
              group by incident_type order by count(*) desc, incident_type limit 5) t
  left join incidents i on i.incident_type = t.incident_type and i.occurred is not null
       and month(i.occurred) = m.month
group by all""")
IMPACT_SUMMARY_SQL = with_base("""
select measure, count(x) as n, avg(x) as mean, stddev_samp(x) as std, min(x) as min,
       quantile_cont(x, 0.25) as q25, quantile_cont(x, 0.5) as median, quantile_cont(x, 0.75) as q75,
       max(x) as max
from (unpivot (select families_affected, homes_destroyed, homes_damaged, injured, deaths, severity from incidents)
      on families_affected, homes_destroyed, homes_damaged, injured, deaths, severity into name measure value x)
group by measure""")
TOP_SEVERE_SQL = with_base("""
select cast(row_number() over (order by severity desc, occurred asc nulls last, report_id, updated_at) as integer)
         as rank, report_id, occurred, entity, incident_type, severity
from incidents order by rank limit 10""")
DATASET_PROFILE_SQL = with_base("""
select variable, count(*) as n_rows, min(ts) as first_ts, max(ts) as last_ts, min(value) as min, max(value) as max,
       avg(value) as mean, count(distinct entity) as n_entities, count(distinct station_code) as n_stations,
       quantile_cont(value, 0.95) as p95
from readings group by variable""")
VALUE_HISTOGRAM_SQL = with_base("""
select r.variable, cast(b.bin as integer) as bin, r.lo + (b.bin - 1) * r.w as lower, r.lo + b.bin * r.w as upper,
  (select count(*) from readings x where x.variable = r.variable
     and (x.value >= r.lo + (b.bin - 1) * r.w or b.bin = 1)
     and (x.value < r.lo + b.bin * r.w or b.bin = 50)) as n,
  (select count(*) from readings x where x.variable = r.variable
     and (x.value >= r.lo + (b.bin - 1) * r.w or b.bin = 1)
     and (x.value < r.lo + b.bin * r.w or b.bin = 50)) / (r.tot * r.w) as density
from (select variable, lo, hi, tot, (hi - lo) / 50 as w from (
        select variable, case when min(value) = max(value) then min(value) - 0.5 else min(value) end as lo,
               case when min(value) = max(value) then max(value) + 0.5 else max(value) end as hi,
               count(*) as tot from readings group by variable)) r
cross join range(1, 51) b(bin)""")
ALIGNED_SERIES_SQL = with_base("""
select t.period, t.mean as temp, p.mean as prec, h.mean as hum,
  (select count(*) from incidents i where cast(date_trunc('month', i.occurred) as date) = t.period) as n_incidents
from region_stats t join region_stats p on p.period = t.period and p.variable = 'prec'
join region_stats h on h.period = t.period and h.variable = 'hum'
where t.variable = 'temp' and t.mean is not null and p.mean is not null and h.mean is not null""")
CORRELATION_MATRIX_SQL = f"""
with a as ({ALIGNED_SERIES_SQL}),
l as (unpivot (select period, temp, prec, hum, cast(n_incidents as double) as n_incidents from a)
      on temp, prec, hum, n_incidents into name col value v)
select x.col as x, y.col as y,
  case when stddev_samp(x.v) > 0 and stddev_samp(y.v) > 0 then
    case when x.col = y.col then 1.0 else corr(x.v, y.v) end end as r
from l x join l y on x.period = y.period group by x.col, y.col"""
CONDITIONS_BY_TYPE_SQL = _q("""
select incident_type, count(*) as n_incidents, avg(temp_mean) as temp_avg, count(temp_mean) as temp_count,
  avg(prec_mean) as prec_avg, count(prec_mean) as prec_count, avg(hum_mean) as hum_avg, count(hum_mean) as hum_count
from enriched where incident_type is not null group by incident_type""")
BOX_STATS_SQL = _q("""
select incident_type, variable, count(*) as n, any_value(q1) as q1, any_value(med) as median, any_value(q3) as q3,
  min(x) filter (where x >= q1 - 1.5 * (q3 - q1)) as lower_whisker,
  max(x) filter (where x <= q3 + 1.5 * (q3 - q1)) as upper_whisker,
  count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1)) as n_outliers
from (select *, quantile_cont(x, 0.25) over g as q1, quantile_cont(x, 0.5) over g as med,
             quantile_cont(x, 0.75) over g as q3
      from (select incident_type, 'temp' as variable, temp_mean as x from enriched
            union all select incident_type, 'prec', prec_mean from enriched
            union all select incident_type, 'hum', hum_mean from enriched)
      where x is not null and incident_type in (select incident_type from top_types)
      window g as (partition by incident_type, variable))
group by incident_type, variable""")
INCIDENT_MONTH_CONTRAST_SQL = with_base("""
select scope, variable, count(*) filter (where w) as n_with, count(*) filter (where not w) as n_without,
  avg(mean) filter (where w) as mean_with, avg(mean) filter (where not w) as mean_without,
  avg(mean) filter (where w) - avg(mean) filter (where not w) as diff,
  case when stddev_samp(mean) filter (where not w) > 0 then
    (avg(mean) filter (where w) - avg(mean) filter (where not w)) / stddev_samp(mean) filter (where not w) end as z
from (
  select 'region' as scope, variable, mean, period in (
    select cast(date_trunc('month', occurred) as date) from incidents where occurred is not null) as w
  from region_stats where mean is not null
  union all
  select entity, variable, mean, exists (select 1 from incidents i where i.entity = e.entity
    and cast(date_trunc('month', i.occurred) as date) = e.period) as w
  from entity_stats e where mean is not null)
group by scope, variable
having count(*) filter (where w) > 0 and count(*) filter (where not w) > 0""")
OBSERVED_BALANCE_SQL = with_base("""
select count(*) as n_months, count(*) filter (where w) as n_with, count(*) filter (where not w) as n_without,
  count(*) filter (where not w) / greatest(count(*) filter (where w), 1) as ratio
from (select entity, period, exists (select 1 from incidents i where i.entity = m.entity
        and cast(date_trunc('month', i.occurred) as date) = m.period) as w
      from (select distinct entity, cast(date_trunc('month', ts) as date) as period from readings
            where variable = 'temp' and entity is not null) m)""")
LATE_ARRIVAL_AUDIT_SQL = with_base("""
select v.variable, b.bucket, count(l.secs) as n, count(l.secs) / sum(count(l.secs)) over (partition by v.variable)
         as share, max(l.secs) / 86400.0 as max_days
from (select distinct variable from readings) v
cross join (values ('hour'), ('day'), ('week'), ('month'), ('later')) b(bucket)
left join (select variable, secs, case when secs <= 3600 then 'hour' when secs <= 86400 then 'day'
             when secs <= 604800 then 'week' when secs <= 2592000 then 'month' else 'later' end as bucket
           from (select variable, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 as secs from readings)) l
  on l.variable = v.variable and l.bucket = b.bucket
group by v.variable, b.bucket""")
