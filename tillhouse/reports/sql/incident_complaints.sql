-- The three commonest complaints of each channel over July and August 2024 together.
-- uses: distinct_responses
WITH complaints AS (
    SELECT channel, comment, count(*) AS responses
    FROM distinct_responses
    WHERE channel IS NOT NULL AND points < 0 AND replace(comment, ' ', '') <> ''
      AND strftime(responded_at, '%Y-%m') IN ('2024-07', '2024-08')
    GROUP BY ALL
)
SELECT channel, rank() OVER (PARTITION BY channel ORDER BY responses DESC, comment)::INT AS position, comment, responses
FROM complaints QUALIFY position <= 3
