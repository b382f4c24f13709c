-- The three periods that each month of the calendar belongs to.
-- uses: dim_date
SELECT year_month, unnest(['month', 'year', 'total']) AS period_type,
       unnest([year_month, left(year_month, 4), 'Todo']) AS period
FROM (SELECT DISTINCT year_month FROM dim_date)
