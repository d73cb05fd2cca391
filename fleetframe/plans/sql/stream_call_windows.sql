SELECT
    time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(earlier) AS window_start, op,
    count(*) AS calls, count(*) FILTER (NOT ok) AS failures, failures / calls AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM capture_rows WHERE seq = 0)
GROUP BY window_start, op
