"""Late rows against a direct computation, in any session time zone."""

import datetime as dt
import random

from clicklab.operators.summaries import late_arrivals

UTC = dt.timezone.utc


def test_late_arrivals_in_another_time_zone(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 1, 22, tzinfo=UTC)
    rows = []
    for i in range(400):
        delivered = start + dt.timedelta(seconds=rng.choice([30, 47]) * rng.randrange(6000))
        rows.append((i, delivered - dt.timedelta(seconds=rng.choice([1, 5, 4000, 90_000])), delivered))
    days = {}
    for _, logged, delivered in rows:
        latest = max((e for _, e, d in rows if d < delivered), default=None)
        delay = (latest - logged).total_seconds() if latest and latest > logged else 0.0
        days.setdefault(logged.date(), []).append(delay)
    want = sorted((day, len(d), sum(x > 0 for x in d), max(d)) for day, d in days.items())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows, "delivery_id long, logged_at timestamp, delivered_at timestamp")
        found = sorted((r.event_day, r.rows, r.late_rows, r.max_delay_seconds) for r in late_arrivals(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == want and len(want) > 2
