-- Each response once, with the points whose mean is the NPS. The channel is null unless it is listed.
SELECT DISTINCT *,
       100 * ((score >= 9)::INT - (score <= 6)::INT) AS points,
       ['Detractor', 'Pasivo', 'Promotor'][points // 100 + 2] AS nps_group,
       CASE channel_id WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel
FROM nps_response
