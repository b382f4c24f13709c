-- NPS by month and channel.
-- uses: distinct_responses
SELECT strftime(responded_at, '%Y-%m') AS year_month, channel, count(*) AS responses,
       round(sum(points) * 10 / count(*))::BIGINT / 10 AS nps
FROM distinct_responses WHERE channel IS NOT NULL GROUP BY ALL
