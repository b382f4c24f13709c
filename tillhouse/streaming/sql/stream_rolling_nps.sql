-- The four-week NPS once all responses have arrived.
-- uses: distinct_responses
SELECT window_start, channel, count(*) AS responses, round(sum(points) * 10 / count(*))::BIGINT / 10 AS nps
FROM (SELECT *, responded_at::DATE - unnest(range(28))::INT AS window_start FROM distinct_responses)
WHERE channel IS NOT NULL AND dayname(window_start) = 'Monday'
GROUP BY ALL
