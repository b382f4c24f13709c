-- Users and sessions by month. All logins without an account make one user.
-- uses: distinct_sessions
SELECT strftime(started_at, '%Y-%m') AS year_month,
       count(DISTINCT known_id) + (count(customer_id) > count(known_id))::INT AS active_users, count(*) AS sessions,
       round(count(customer_id) * 1000 / count(*)) / 10 AS logged_pct
FROM distinct_sessions GROUP BY ALL
