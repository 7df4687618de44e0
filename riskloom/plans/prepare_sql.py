"""Reference SQL of the preparation jobs (see :mod:`riskloom.plans.base_sql`)."""

from riskloom.plans.base_sql import key_sql, type_sql, with_base

EXTRACT_INCIDENTS_SQL = with_base("select * from scoped_incidents")

EXTRACT_YEARLY_SQL = with_base("""
select variable, cast(year(_ts) as integer) as year, station_code, sensor_code, observed_at, value, unit,
       station_name, region, entity, lat, lon, ingested_at
from scoped_readings""")

#: Appending the slices of all years gives the scoped rows back, each as often as it was.
UNION_SLICES_SQL = EXTRACT_YEARLY_SQL

NORMALIZE_KEYS_SQL = with_base(f"""
select raw, {key_sql('raw')} as key from (
  select entity as raw from raw_readings union select entity from incident_reports)""")

NORMALIZE_TYPES_SQL = f"""
select incident_type as raw, {type_sql('incident_type')} as type, count(*) as n
from incident_reports group by all"""

CLEAN_READINGS_SQL = with_base("select * from readings")

CLEAN_INCIDENTS_SQL = with_base("select * from incidents")

SEVERITY_INDEX_SQL = with_base("""
select incident_type, count(*) as n, sum(severity) as total, avg(severity) as mean,
       quantile_cont(severity, 0.5) as median, max(severity) as max
from incidents group by all""")

LOAD_RAW_FEEDS_SQL = with_base("""
select variable, station_code, sensor_code, observed_at, value, unit, station_name, region, entity, lat, lon,
       ingested_at from raw_readings""")

MONTHLY_ENTITY_STATS_SQL = with_base("select * from entity_stats")

PREPARE_TABLES_SQL = MONTHLY_ENTITY_STATS_SQL

MONTHLY_REGION_STATS_SQL = with_base("select * from region_stats")

READING_ANOMALIES_SQL = with_base("""
select r.variable, r.station_code, r.ts, r.value, r.entity, m.entity_mean, m.entity_std,
       case when m.entity_std > 0 then (r.value - m.entity_mean) / m.entity_std else 0 end as z,
       abs(case when m.entity_std > 0 then (r.value - m.entity_mean) / m.entity_std else 0 end) > 3 as is_anomaly
from readings r left join (
  select variable, entity, avg(value) as entity_mean, stddev_samp(value) as entity_std
  from readings where entity is not null group by all) m
on m.variable = r.variable and m.entity = r.entity""")

ANOMALY_RATE_SQL = f"""
with flagged as ({READING_ANOMALIES_SQL})
select variable, count(*) as n_rows, count(*) filter (where is_anomaly) as n_anomalies,
       100.0 * count(*) filter (where is_anomaly) / count(*) as pct
from flagged group by all"""

DENSE_PANEL_SQL = with_base("select * from dense")

FALLBACK_JOIN_SQL = with_base("""
select v.variable, d.entity, d.period, coalesce(e.mean, r.mean) as mean, coalesce(e.std, r.std) as std,
       coalesce(e.min, r.min) as min, coalesce(e.max, r.max) as max, e.n as n, e.n is null as from_region
from dense d cross join (values ('temp'), ('prec'), ('hum')) v(variable)
left join entity_stats e on e.variable = v.variable and e.entity = d.entity and e.period = d.period
left join region_stats r on r.variable = v.variable and r.period = d.period""")

PANEL_BASE_SQL = with_base("select * from panel")


def _feature_sql(x: str) -> str:
    w = "partition by entity order by period"
    return f"""
    lag({x}, 1) over ({w}) as {x}_lag1, lag({x}, 2) over ({w}) as {x}_lag2, lag({x}, 3) over ({w}) as {x}_lag3,
    avg({x}) over ({w} rows between 3 preceding and 1 preceding) as {x}_roll3,
    avg({x}) over ({w} rows between 6 preceding and 1 preceding) as {x}_roll6,
    ({x} - avg({x}) over (partition by entity))
      / coalesce(nullif(stddev_samp({x}) over (partition by entity), 0), 1) as {x}_z,
    case when {x} is not null then
      ((select count(*) from panel q where q.entity = p.entity and q.{x} < p.{x}) + 1
       + (select count(*) from panel q where q.entity = p.entity and q.{x} <= p.{x})) / 2.0
      / count({x}) over (partition by entity) end as {x}_rank"""


PANEL_FEATURES_SQL = with_base(f"""
select p.*, {_feature_sql('temp_mean')}, {_feature_sql('prec_mean')}, {_feature_sql('hum_mean')},
  cast(month(period) as integer) as month, cast(year(period) as integer) as year,
  sin(2 * pi() * month(period) / 12) as month_sin, cos(2 * pi() * month(period) / 12) as month_cos,
  case when month(period) in (4, 5, 10, 11) then 1 else 0 end as rainy_season,
  cast(coalesce(lag(label, 1) over (partition by entity order by period), 0) as integer) as label_lag1,
  cast(coalesce(lag(label, 2) over (partition by entity order by period), 0) as integer) as label_lag2
from panel p""")


def _subset(cols: list[str]) -> str:
    return f"with f as ({PANEL_FEATURES_SQL}) select entity, period, {', '.join(cols)} from f"


LAG_FEATURES_SQL = _subset([f"{v}_mean_lag{k}" for v in ("temp", "prec", "hum") for k in (1, 2, 3)])
TRAILING_MEANS_SQL = _subset([f"{v}_mean_roll{k}" for v in ("temp", "prec", "hum") for k in (3, 6)])
PANEL_ZSCORE_SQL = _subset([f"{v}_mean_z" for v in ("temp", "prec", "hum")])
PERCENTILE_RANK_SQL = _subset([f"{v}_mean_rank" for v in ("temp", "prec", "hum")])
LABEL_LAGS_SQL = _subset(["label_lag1", "label_lag2"])

CALENDAR_FEATURES_SQL = with_base("""
select period, cast(month(period) as integer) as month, cast(year(period) as integer) as year,
  sin(2 * pi() * month(period) / 12) as month_sin, cos(2 * pi() * month(period) / 12) as month_cos,
  case when month(period) in (4, 5, 10, 11) then 1 else 0 end as rainy_season
from periods""")

READING_DROP_COUNTS_SQL = with_base("""
select variable, count(*) as n_read, count(*) filter (where ts is null or value is null) as n_dropped
from typed_readings group by variable""")
