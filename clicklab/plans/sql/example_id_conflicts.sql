with versions as (
    select example_id, count(*) as n from ad_examples
    group by example_id, split, clicked, int_feature_1, categorical_feature_2, categorical_feature_3, logged_at
)
select example_id, count(*) as versions, sum(n)::bigint as rows from versions group by example_id having count(*) > 1
