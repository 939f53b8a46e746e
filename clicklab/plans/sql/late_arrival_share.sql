WITH batches AS (
    SELECT delivered_at, max(logged_at) AS latest FROM example_deliveries GROUP BY delivered_at
),
before AS (
    SELECT delivered_at,
        max(latest) OVER (ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM batches
),
rows_before AS (
    SELECT d.logged_at, b.latest, b.latest > d.logged_at AS late
    FROM example_deliveries d JOIN before b USING (delivered_at)
)
SELECT
    CAST(logged_at AS DATE) AS event_day,
    count(*) AS rows,
    count(*) FILTER (WHERE late) AS late_rows,
    count(*) FILTER (WHERE late) / count(*) AS late_share,
    coalesce(max((epoch_us(latest) - epoch_us(logged_at)) / 1e6) FILTER (WHERE late), 0.0) AS max_delay_seconds
FROM rows_before
GROUP BY ALL
