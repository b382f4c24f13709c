-- The exact counts that the sketches estimate.
-- uses: distinct_sessions, period_members
SELECT period_type, period, sources.source, count(DISTINCT known_id) AS active_users
FROM distinct_sessions
JOIN period_members ON year_month = strftime(started_at, '%Y-%m'),
unnest([source_code, 'Todos']) sources (source)
WHERE known_id IS NOT NULL
GROUP BY ALL
