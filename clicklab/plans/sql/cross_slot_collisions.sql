with vocab as (select distinct feature, value, id from saved_vocab),
slots as (
    select e.example_id, coalesce(e.int_feature_1, -1) as x,
           coalesce(v2.id, -1) as categorical_feature_2_id, coalesce(v3.id, -1) as categorical_feature_3_id,
           case when v2.id >= 0 then v2.id % 10000 end as slot_2,
           case when v3.id >= 0 then v3.id % 10000 end as slot_3
    from ad_examples e
    left join vocab v2 on v2.feature = 'categorical_feature_2' and v2.value = e.categorical_feature_2
    left join vocab v3 on v3.feature = 'categorical_feature_3' and v3.value = e.categorical_feature_3
),
crossed as (select slot_2, slot_3, case when slot_2 is not null and slot_3 is not null then ('0x' || substr(md5(slot_2::varchar || '|' || slot_3::varchar), 1, 15))::bigint % 1000000 end as "cross" from slots),
pairs as (select "cross", slot_2, slot_3, count(*) as n from crossed where "cross" is not null group by 1, 2, 3)
select "cross", count(*) as pairs, sum(n)::bigint as rows from pairs group by "cross" having count(*) >= 2
