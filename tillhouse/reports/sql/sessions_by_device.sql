-- Sessions by device.
-- uses: distinct_sessions
SELECT device_label AS device, count(*) AS sessions,
       round(count(*) * 1000 / (SELECT count(*) FROM distinct_sessions)) / 10 AS sessions_pct
FROM distinct_sessions GROUP BY device_label
