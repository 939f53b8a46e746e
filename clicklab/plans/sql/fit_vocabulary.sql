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
vocab as (
    select feature, value, frequency,
           row_number() over (partition by feature order by frequency desc, value desc) - 1 as id
    from counts where frequency >= 100
)
select feature, value, frequency, id from vocab
