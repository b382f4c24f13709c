-- Known customers, and the sessions of everyone else.
-- uses: distinct_sessions
SELECT *, identified_customers + anonymous_sessions AS combined_total
FROM (
    SELECT count(DISTINCT known_id) AS identified_customers, count(*) - count(known_id) AS anonymous_sessions
    FROM distinct_sessions
)
