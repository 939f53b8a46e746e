with values_ as (
    select 'categorical_feature_2' as feature, coalesce(categorical_feature_2, '') as value, clicked from (select * from ad_examples where split = 'train' and clicked in (0, 1))
    union all
    select 'categorical_feature_3', coalesce(categorical_feature_3, ''), clicked from (select * from ad_examples where split = 'train' and clicked in (0, 1))
)
select feature, value, count(*) as rows, sum(clicked)::bigint as clicks, sum(clicked)::double / count(*) as click_rate
from values_ group by feature, value
