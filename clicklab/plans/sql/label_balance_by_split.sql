select split, count(*) as rows,
       count(*) filter (where clicked in (0, 1)) as labelled_rows,
       count(*) filter (where clicked is null or clicked not in (0, 1)) as rejected_rows,
       count(*) filter (where clicked = 1) as clicks,
       case when count(*) filter (where clicked in (0, 1)) > 0
            then (count(*) filter (where clicked = 1))::double / count(*) filter (where clicked in (0, 1)) end as label_mean
from ad_examples group by split
