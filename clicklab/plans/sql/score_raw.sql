with vocab as (select distinct feature, value, id from saved_vocab),
weights as (select distinct block, slot, weight from saved_weights),
scored_in as (
    select s.*, ((x >= 0.49)::int + (x >= 0.99)::int + (x >= 1.74)::int + (x >= 2.865)::int) as bucket from (select e.example_id, coalesce(e.int_feature_1, -1) as x, e.clicked, e.split,
           case when v2.id >= 0 then v2.id % 10000 end as slot_2, case when v3.id >= 0 then v3.id % 10000 end as slot_3
    from ad_examples e
    left join vocab v2 on v2.feature = 'categorical_feature_2' and v2.value = e.categorical_feature_2
    left join vocab v3 on v3.feature = 'categorical_feature_3' and v3.value = e.categorical_feature_3 where e.split = 'test') s
),
scored as (
    select s.*, coalesce((select weight from weights where block = 'bias' and slot = 0), 0)
        + coalesce(wb.weight, 0) + coalesce(w2.weight, 0) + coalesce(w3.weight, 0) as logit
    from scored_in s
    left join weights wb on wb.block = 'bucket' and wb.slot = s.bucket
    left join weights w2 on w2.block = 'categorical_feature_2' and w2.slot = s.slot_2
    left join weights w3 on w3.block = 'categorical_feature_3' and w3.slot = s.slot_3
)
select example_id, logit, 1 / (1 + exp(-logit)) as probability, (1 / (1 + exp(-logit)) > 0.5)::bigint as predicted_class from scored
