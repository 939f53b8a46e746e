select example_id, x as int_feature_1, ((x >= 0.49)::int + (x >= 0.99)::int + (x >= 1.74)::int + (x >= 2.865)::int)::int as bucket
from (select example_id, coalesce(int_feature_1, -1) as x from ad_examples)
