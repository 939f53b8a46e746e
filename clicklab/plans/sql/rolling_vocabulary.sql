WITH train AS (
    SELECT CAST(logged_at AS DATE) AS day, categorical_feature_2 AS c2, categorical_feature_3 AS c3
    FROM ad_examples
    WHERE split = 'train' AND clicked IN (0, 1)
),
vals AS (
    SELECT day, 'categorical_feature_2' AS feature, c2 AS value FROM train
    UNION ALL
    SELECT day, 'categorical_feature_3' AS feature, c3 AS value FROM train
),
counted AS (
    SELECT d.day AS window_end, v.feature, v.value, count(*) AS frequency
    FROM (SELECT DISTINCT day FROM train) d JOIN vals v ON v.day BETWEEN d.day - 6 AND d.day
    WHERE v.value <> '' AND NOT regexp_matches(v.value, '[\r\n]')
    GROUP BY ALL
    HAVING count(*) >= 100
)
SELECT window_end, feature, value, frequency,
    row_number() OVER (PARTITION BY window_end, feature ORDER BY frequency DESC, value DESC) - 1 AS id
FROM counted
