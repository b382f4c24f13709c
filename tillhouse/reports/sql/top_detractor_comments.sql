-- The three commonest complaints of each channel and month.
-- uses: distinct_responses
WITH complaints AS (
    SELECT channel, strftime(responded_at, '%Y-%m') AS year_month, comment, count(*) AS responses
    FROM distinct_responses WHERE channel IS NOT NULL AND points < 0 AND replace(comment, ' ', '') <> '' GROUP BY ALL
)
SELECT channel, year_month,
       rank() OVER (PARTITION BY channel, year_month ORDER BY responses DESC, comment)::INT AS position,
       comment, responses
FROM complaints QUALIFY position <= 3
