with vocab as (select distinct feature, value, id from saved_vocab),
slots as (
    select e.example_id, coalesce(e.int_feature_1, -1) as x,
           coalesce(v2.id, -1) as categorical_feature_2_id, coalesce(v3.id, -1) as categorical_feature_3_id,
           case when v2.id >= 0 then v2.id % 10000 end as slot_2,
           case when v3.id >= 0 then v3.id % 10000 end as slot_3
    from ad_examples e
    left join vocab v2 on v2.feature = 'categorical_feature_2' and v2.value = e.categorical_feature_2
    left join vocab v3 on v3.feature = 'categorical_feature_3' and v3.value = e.categorical_feature_3
)
select example_id,
       list_filter([((x >= 0.49)::int + (x >= 0.99)::int + (x >= 1.74)::int + (x >= 2.865)::int)::bigint, 5 + slot_2, 10005 + slot_3], lambda v: v is not null) as active_indices,
       20005::bigint as width
from slots
