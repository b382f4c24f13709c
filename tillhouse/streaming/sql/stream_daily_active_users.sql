-- The daily visits once all sessions have arrived.
-- uses: distinct_sessions
SELECT started_at::DATE AS session_day, count(*) AS sessions, count(customer_id) AS logged_sessions,
       count(DISTINCT known_id) AS active_users
FROM distinct_sessions GROUP BY ALL
