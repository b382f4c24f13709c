-- Sessions by traffic source.
-- uses: distinct_sessions
SELECT source_label AS source, count(*) AS sessions, round(count(customer_id) * 1000 / count(*)) / 10 AS logged_pct,
       round(sum(date_diff('second', started_at, ended_at)) / (6 * count(ended_at)))::BIGINT / 10 AS avg_minutes
FROM distinct_sessions GROUP BY source_label
