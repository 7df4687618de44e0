"""Reference SQL of the model-preparation jobs."""

from riskloom.plans.base_sql import with_base
from riskloom.plans.prepare_sql import PANEL_FEATURES_SQL

_STATS = [f"{v}_{s}" for v in ("temp", "prec", "hum") for s in ("mean", "std", "min", "max", "n")]
_WINDOW = [f"{v}_mean_{s}" for v in ("temp", "prec", "hum")
           for s in ("lag1", "lag2", "lag3", "roll3", "roll6", "z", "rank")]
_CAL = ["month", "year", "month_sin", "month_cos", "rainy_season", "label_lag1", "label_lag2"]
FEATURE_NAMES = _STATS + _WINDOW + _CAL

_MODEL = f"""
with f as ({PANEL_FEATURES_SQL}),
m as (select * from f where temp_mean is not null),
cut as (select period as cutoff from (
  select period, row_number() over (order by period) - 1 as i, count(*) over () as n
  from (select distinct period from m)) where i = floor(n * 0.8)),
s as (select entity, period, case when period < cutoff then 'train' else 'test' end as split, cutoff
      from m, cut),
tr as (select entity, period, row_number() over (order by entity, period) as pos, count(*) over () as n
       from s where split = 'train'),
parts as (
  select entity, period, case when pos > n - greatest(floor(0.2 * n), 1) then 'validation' else 'fit' end as part
  from tr
  union all select entity, period, 'test' from s where split = 'test')
"""

MODEL_FEATURE_MATRIX_SQL = _MODEL + f"""
select entity, period, label, [{', '.join(f'coalesce(cast({c} as double), 0)' for c in FEATURE_NAMES)}] as features
from m"""

TEMPORAL_SPLIT_SQL = _MODEL + "select * from s"

VALIDATION_SPLIT_SQL = _MODEL + "select * from parts"

CLASS_BALANCE_SQL = _MODEL + """
select scope, count(*) filter (where label = 1) as n_pos, count(*) filter (where label = 0) as n_neg,
  count(*) filter (where label = 1) / count(*) as prevalence,
  count(*) filter (where label = 0) / greatest(count(*) filter (where label = 1), 1) as ratio
from (select 'panel' as scope, label from f
      union all select 'model', label from m
      union all select s.split, m.label from m join s using (entity, period)
      union all select p.part, m.label from m join parts p using (entity, period) where p.part <> 'test')
group by scope"""

ENTITY_PROFILES_SQL = _MODEL + """
select * from (
  select 'train' as scope, entity, avg(temp_mean) as temp_mean, avg(prec_mean) as prec_mean,
    avg(hum_mean) as hum_mean, avg(temp_std) as temp_std, avg(prec_std) as prec_std, avg(hum_std) as hum_std
  from m where period < (select cutoff from cut) group by entity
  union all
  select 'all', entity, avg(temp_mean), avg(prec_mean), avg(hum_mean), avg(temp_std), avg(prec_std), avg(hum_std)
  from m group by entity)
where temp_mean is not null and prec_mean is not null and hum_mean is not null
  and temp_std is not null and prec_std is not null and hum_std is not null"""

LEAD_TARGETS_SQL = _MODEL + """
select * from (
  select 'temp_t1' as target, entity, period, temp_mean as current,
         lead(temp_mean, 1) over (partition by entity order by period) as future from m
  union all
  select 'prec_t1', entity, period, prec_mean, lead(prec_mean, 1) over (partition by entity order by period) from m
  union all
  select 'prec_t3', entity, period, prec_mean, lead(prec_mean, 3) over (partition by entity order by period) from m)
where current is not null and future is not null"""

TYPE_LABELS_SQL = with_base("""
select t.incident_type, m.entity, m.period,
  case when exists (select 1 from incidents i where i.incident_type = t.incident_type and i.entity = m.entity
    and cast(date_trunc('month', i.occurred) as date) = m.period) then 1 else 0 end as label
from (select incident_type from incidents where incident_type is not null
      group by incident_type order by count(*) desc, incident_type limit 5) t
cross join m""", extra_ctes=_MODEL.strip()[len("with "):])
