with expanded as (
    select case when report_date < date '2026-03-23' then 'train' else 'eval' end as split,
           case when conversions > 1 then 1 else conversions end as clicked,
           coalesce(impressions, -1) as int_feature_1,
           coalesce(zone_id, '') as categorical_feature_2, coalesce(geo, '') as categorical_feature_3
    from ad_reports r, range(0, case when r.conversions > 1 then r.conversions + 1 else 1 end) as t(i)
    where r.conversions is not null
),
values_ as (
    select 'categorical_feature_2' as feature, categorical_feature_2 as value from expanded where split = 'train'
    union all
    select 'categorical_feature_3', categorical_feature_3 from expanded where split = 'train'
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
    from expanded e
    left join vocab v2 on v2.feature = 'categorical_feature_2' and v2.value = e.categorical_feature_2
    left join vocab v3 on v3.feature = 'categorical_feature_3' and v3.value = e.categorical_feature_3)
select split, clicked, int_feature_1, categorical_feature_2_id, categorical_feature_3_id from enc
