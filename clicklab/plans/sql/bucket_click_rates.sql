select ((x >= 0.49)::int + (x >= 0.99)::int + (x >= 1.74)::int + (x >= 2.865)::int)::int as bucket, count(*) as rows, sum(clicked)::bigint as clicks, sum(clicked)::double / count(*) as click_rate
from (select coalesce(int_feature_1, -1) as x, clicked from (select * from ad_examples where split = 'train' and clicked in (0, 1))) group by 1
