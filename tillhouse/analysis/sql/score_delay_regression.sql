-- The least-squares line of score on days.
-- uses: rated_deliveries
WITH samples AS (
    SELECT unnest([province, 'Todas']) AS province, score, days FROM rated_deliveries WHERE score BETWEEN 0 AND 10
),
moments AS (
    SELECT province, count(*) AS responses, avg(score) AS mean_score, avg(days) AS mean_days,
           covar_pop(score, days) AS together, if(count(DISTINCT days) > 1, var_pop(days), NULL) AS of_days,
           if(count(DISTINCT score) > 1, var_pop(score), NULL) AS of_scores
    FROM samples GROUP BY province
)
SELECT province, responses, mean_score - together / of_days * mean_days AS intercept,
       together / of_days AS slope_per_day, together * together / (of_days * of_scores) AS r_squared
FROM moments
