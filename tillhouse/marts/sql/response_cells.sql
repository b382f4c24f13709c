-- Each response of a listed channel once for every cell that it belongs to.
-- uses: distinct_responses, period_members
SELECT period_type, period, unnest([channel, 'Todos']) AS channel, points
FROM distinct_responses JOIN period_members ON year_month = strftime(responded_at, '%Y-%m')
WHERE channel_id IN (1, 2)
