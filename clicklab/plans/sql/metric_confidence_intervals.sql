WITH scored AS (
    SELECT model_id, clicked, probability AS p,
        CASE WHEN clicked = 1 THEN -ln(greatest(least(probability, 1 - 1e-15), 1e-15))
            ELSE -ln(1 - greatest(least(probability, 1 - 1e-15), 1e-15)) END AS loss
    FROM scored_examples
    WHERE clicked IN (0, 1) AND probability IS NOT NULL
),
ranked AS (
    SELECT *,
        count(*) FILTER (WHERE clicked = 0) OVER w AS neg_to,
        count(*) FILTER (WHERE clicked = 1) OVER w AS pos_to,
        count(*) FILTER (WHERE clicked = 0) OVER (PARTITION BY model_id, p) AS neg_at,
        count(*) FILTER (WHERE clicked = 1) OVER (PARTITION BY model_id, p) AS pos_at,
        count(*) FILTER (WHERE clicked = 0) OVER (PARTITION BY model_id) AS neg,
        count(*) FILTER (WHERE clicked = 1) OVER (PARTITION BY model_id) AS pos
    FROM scored
    WINDOW w AS (PARTITION BY model_id ORDER BY p RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
shares AS (
    SELECT model_id, clicked, loss,
        CASE WHEN clicked = 1 AND neg > 0 THEN (neg_to - neg_at / 2) / neg
            WHEN clicked = 0 AND pos > 0 THEN (pos - pos_to + pos_at / 2) / pos END AS share
    FROM ranked
),
summed AS (
    SELECT model_id, count(*) AS rows, avg(loss) AS log_loss, 1.96 * stddev_samp(loss) / sqrt(count(*)) AS loss_by,
        avg(share) FILTER (WHERE clicked = 1) AS auc,
        1.96 * sqrt(
            var_samp(share) FILTER (WHERE clicked = 1) / count(*) FILTER (WHERE clicked = 1)
            + var_samp(share) FILTER (WHERE clicked = 0) / count(*) FILTER (WHERE clicked = 0)
        ) AS auc_by
    FROM shares
    GROUP BY model_id
)
SELECT model_id, rows, log_loss, log_loss - loss_by AS log_loss_low, log_loss + loss_by AS log_loss_high,
    auc, auc - auc_by AS auc_low, auc + auc_by AS auc_high
FROM summed
