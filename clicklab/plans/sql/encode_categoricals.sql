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
),
enc as (select e.*, coalesce(v2.id, -1) as categorical_feature_2_id, coalesce(v3.id, -1) as categorical_feature_3_id
    from (select example_id, split, clicked, coalesce(int_feature_1, -1) as int_feature_1, categorical_feature_2, categorical_feature_3
      from ad_examples where split in ('train', 'eval') and clicked in (0, 1)) e
    left join vocab v2 on v2.feature = 'categorical_feature_2' and v2.value = e.categorical_feature_2
    left join vocab v3 on v3.feature = 'categorical_feature_3' and v3.value = e.categorical_feature_3)
select example_id, split, clicked, int_feature_1, categorical_feature_2_id, categorical_feature_3_id from enc
