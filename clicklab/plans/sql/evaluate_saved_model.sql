with vocab as (select distinct feature, value, id from saved_vocab),
weights as (select distinct block, slot, weight from saved_weights),
scored_in as (
    select s.*, ((x >= 0.49)::int + (x >= 0.99)::int + (x >= 1.74)::int + (x >= 2.865)::int) as bucket from (select e.example_id, coalesce(e.int_feature_1, -1) as x, e.clicked, e.split,
           case when v2.id >= 0 then v2.id % 10000 end as slot_2, case when v3.id >= 0 then v3.id % 10000 end as slot_3
    from ad_examples e
    left join vocab v2 on v2.feature = 'categorical_feature_2' and v2.value = e.categorical_feature_2
    left join vocab v3 on v3.feature = 'categorical_feature_3' and v3.value = e.categorical_feature_3 where e.split = 'eval' and e.clicked in (0, 1)) s
),
scored as (
    select s.*, coalesce((select weight from weights where block = 'bias' and slot = 0), 0)
        + coalesce(wb.weight, 0) + coalesce(w2.weight, 0) + coalesce(w3.weight, 0) as logit
    from scored_in s
    left join weights wb on wb.block = 'bucket' and wb.slot = s.bucket
    left join weights w2 on w2.block = 'categorical_feature_2' and w2.slot = s.slot_2
    left join weights w3 on w3.block = 'categorical_feature_3' and w3.slot = s.slot_3
),
probs as (select clicked, 1 / (1 + exp(-logit)) as probability from scored),
counts as (
    select probability as p, sum((clicked = 1)::int) as pos, sum((clicked = 0)::int) as neg
    from probs where clicked in (0, 1) and probability is not null
    group by probability
),
running as (
    select *, sum(pos) over ( order by p desc rows between unbounded preceding and current row) as cum_pos,
              sum(neg) over ( order by p desc rows between unbounded preceding and current row) as cum_neg
    from counts
),
agg as (
    select sum(pos)::double as P, sum(neg)::double as N,
        sum(pos * -ln(least(greatest(p, 1e-15), 1 - 1e-15)) + neg * -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))) as loss,
        sum(pos * cum_neg) as s_cum, sum(pos * neg) as s_tie,
        sum(pos * cum_pos / (cum_pos + cum_neg)) as s_pr,
        sum(case when p > 0.5 then pos else 0 end) as tp, sum(case when p > 0.5 then pos + neg else 0 end) as pred_pos,
        sum(case when p > 0.5 then 0 else neg end) as tn, sum(p * (pos + neg)) as p_sum
    from running 
)
select (P + N)::bigint as rows, loss / (P + N) as log_loss,
    case when P > 0 and N > 0 then (P * N - s_cum + 0.5 * s_tie) / (P * N) end as auc,
    case when P > 0 then s_pr / P end as pr_auc,
    (tp + tn) / (P + N) as accuracy,
    case when pred_pos > 0 then tp / pred_pos end as precision,
    case when P > 0 then tp / P end as recall,
    P / (P + N) as label_mean, p_sum / (P + N) as prediction_mean
from agg
