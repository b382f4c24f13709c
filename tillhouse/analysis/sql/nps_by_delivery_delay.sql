-- NPS by whole days from order to door.
-- uses: rated_deliveries
SELECT floor(days)::INT AS days_to_door, count(*) AS responses, round(sum(points) * 10 / count(*))::BIGINT / 10 AS nps
FROM rated_deliveries GROUP BY ALL
