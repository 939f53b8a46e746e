select model_id, least(floor(probability * 10), 9)::int as bin, count(*) as rows,
       avg(probability) as mean_probability, avg(clicked::double) as click_rate
from scored_examples where clicked in (0, 1) and probability is not null
group by model_id, least(floor(probability * 10), 9)::int
