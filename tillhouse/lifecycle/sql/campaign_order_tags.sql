-- Each order with the campaigns of its day.
-- uses: distinct_orders
WITH years AS (SELECT DISTINCT year(order_date) AS year FROM sales_order),
days AS (
    SELECT day, rank() OVER (PARTITION BY year(day), month(day), isodow(day) ORDER BY day) AS occurrence
    FROM (SELECT unnest(range(make_date(year, 1, 1), make_date(year + 1, 1, 1), INTERVAL 1 DAY))::DATE AS day
          FROM years)
),
third_sundays AS (SELECT day FROM days WHERE dayname(day) = 'Sunday' AND occurrence = 3),
campaigns (campaign, first_day, last_day) AS (
    VALUES ('hot_sale', DATE '2024-05-13', DATE '2024-05-15'), ('cyber_monday', DATE '2024-11-04', DATE '2024-11-06'),
           ('black_friday', DATE '2024-11-29', DATE '2024-12-01'), ('hot_sale', DATE '2025-05-12', DATE '2025-05-14')
    UNION ALL SELECT 'fathers_day', day - 10, day FROM third_sundays WHERE month(day) = 6
    UNION ALL SELECT 'childrens_day', day - 7, day FROM third_sundays WHERE month(day) = 8
    UNION ALL SELECT 'mothers_day', day - 10, day FROM third_sundays WHERE month(day) = 10
    UNION ALL SELECT 'back_to_school', make_date(year, 2, 15), make_date(year, 3, 10) FROM years
    UNION ALL SELECT 'festive_season', make_date(year, 12, 10), make_date(year, 12, 24) FROM years
    UNION ALL SELECT 'year_end', make_date(year, 12, 26), make_date(year, 12, 31) FROM years
    UNION ALL SELECT 'newsletter', day, day FROM days WHERE dayname(day) = 'Tuesday' AND occurrence IN (2, 4)
)
SELECT order_id, ifnull(campaign, 'none') AS campaign, order_date::DATE AS order_day
FROM distinct_orders LEFT JOIN campaigns ON order_date::DATE BETWEEN first_day AND last_day
