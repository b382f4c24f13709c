-- Each product's part of its channel.
-- uses: sold_lines
SELECT channel, product, sum(quantity)::BIGINT AS units,
       round(sum(line_total) * 100000 / nullif(max(channel_cents), 0))::BIGINT / 10 AS revenue_pct
FROM sold_lines
JOIN (SELECT channel, sum(line_total) * 100 AS channel_cents FROM sold_lines GROUP BY ALL) USING (channel)
GROUP BY ALL
