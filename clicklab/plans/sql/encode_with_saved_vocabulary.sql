with vocab as (select distinct feature, value, id from saved_vocab),
enc as (select e.*, coalesce(v2.id, -1) as categorical_feature_2_id, coalesce(v3.id, -1) as categorical_feature_3_id
    from (select example_id, split, clicked, coalesce(int_feature_1, -1) as int_feature_1, categorical_feature_2, categorical_feature_3 from ad_examples) e
    left join vocab v2 on v2.feature = 'categorical_feature_2' and v2.value = e.categorical_feature_2
    left join vocab v3 on v3.feature = 'categorical_feature_3' and v3.value = e.categorical_feature_3)
select example_id, split, clicked, int_feature_1, categorical_feature_2_id, categorical_feature_3_id from enc
