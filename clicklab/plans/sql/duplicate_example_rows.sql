select example_id, split, clicked, int_feature_1, categorical_feature_2, categorical_feature_3,
       timezone('UTC', logged_at) as logged_at, count(*) as copies
from ad_examples
group by example_id, split, clicked, int_feature_1, categorical_feature_2, categorical_feature_3, logged_at
having count(*) > 1
