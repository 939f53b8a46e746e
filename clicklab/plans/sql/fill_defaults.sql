select example_id, split, clicked, coalesce(int_feature_1, -1) as int_feature_1,
       coalesce(categorical_feature_2, '') as categorical_feature_2,
       coalesce(categorical_feature_3, '') as categorical_feature_3
from ad_examples
