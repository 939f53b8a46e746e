with counts as (
    select model_id, probability as p, sum((clicked = 1)::int) as pos, sum((clicked = 0)::int) as neg
    from scored_examples where clicked in (0, 1) and probability is not null
    group by model_id, probability
),
running as (
    select *, sum(pos) over (partition by model_id order by p desc rows between unbounded preceding and current row) as cum_pos,
              sum(neg) over (partition by model_id order by p desc rows between unbounded preceding and current row) as cum_neg
    from counts
),
agg as (
    select model_id, sum(pos)::double as P, sum(neg)::double as N,
        sum(pos * -ln(least(greatest(p, 1e-15), 1 - 1e-15)) + neg * -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))) as loss,
        sum(pos * cum_neg) as s_cum, sum(pos * neg) as s_tie,
        sum(pos * cum_pos / (cum_pos + cum_neg)) as s_pr,
        sum(case when p > 0.5 then pos else 0 end) as tp, sum(case when p > 0.5 then pos + neg else 0 end) as pred_pos,
        sum(case when p > 0.5 then 0 else neg end) as tn, sum(p * (pos + neg)) as p_sum
    from running group by model_id
)
select model_id, (P + N)::bigint as rows, loss / (P + N) as log_loss,
    case when P > 0 and N > 0 then (P * N - s_cum + 0.5 * s_tie) / (P * N) end as auc,
    case when P > 0 then s_pr / P end as pr_auc,
    (tp + tn) / (P + N) as accuracy,
    case when pred_pos > 0 then tp / pred_pos end as precision,
    case when P > 0 then tp / P end as recall,
    P / (P + N) as label_mean, p_sum / (P + N) as prediction_mean
from agg
