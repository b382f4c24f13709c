-- Each channel's responses by group.
-- uses: distinct_responses
SELECT channel, nps_group, count(*) AS responses, round(count(*) * 1000 / max(in_channel)) / 10 AS channel_pct
FROM distinct_responses
JOIN (SELECT channel, count(*) AS in_channel FROM distinct_responses GROUP BY ALL) USING (channel)
GROUP BY ALL
