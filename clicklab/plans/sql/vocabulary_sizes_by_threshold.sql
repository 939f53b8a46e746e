with values_ as (
    select 'categorical_feature_2' as feature, coalesce(categorical_feature_2, '') as value, clicked from (select * from ad_examples where split = 'train' and clicked in (0, 1))
    union all
    select 'categorical_feature_3', coalesce(categorical_feature_3, ''), clicked from (select * from ad_examples where split = 'train' and clicked in (0, 1))
),
counts as (
    select feature, value, count(*) as frequency from values_
    where value <> '' and not regexp_matches(value, '[\r\n]')
    group by feature, value
),
grid as (
    select f.feature, t.threshold from (values ('categorical_feature_2'), ('categorical_feature_3')) f(feature),
    (values (1), (10), (50), (100), (1000)) t(threshold)
)
select g.feature, g.threshold::bigint as threshold,
       count(c.value) as size, coalesce(sum(c.frequency), 0)::bigint as covered_rows
from grid g left join counts c on c.feature = g.feature and c.frequency >= g.threshold
group by g.feature, g.threshold
