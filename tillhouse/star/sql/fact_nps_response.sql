-- The responses of listed channels with their keys and groups.
-- uses: distinct_responses, dim_customer
SELECT nps_id, strftime(responded_at, '%Y%m%d')::INT AS date_key, ifnull(customer_key, -1) AS customer_key,
       channel_id AS channel_key, score, nps_group, (points > 0)::INT AS is_promoter, (points = 0)::INT AS is_passive,
       (points < 0)::INT AS is_detractor, coalesce(replace(comment, ' ', ''), '') <> '' AS has_comment, comment,
       points AS nps_points
FROM distinct_responses LEFT JOIN dim_customer USING (customer_id)
WHERE channel IS NOT NULL
