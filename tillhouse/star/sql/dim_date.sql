-- Every day from the earliest to the latest moment that the calendar must hold.
-- uses: month_names
WITH moments (moment) AS (
    SELECT unnest([TIMESTAMP '2024-01-01', TIMESTAMP '2025-10-31'])
    UNION ALL SELECT order_date FROM sales_order
    UNION ALL SELECT paid_at FROM payment
    UNION ALL SELECT unnest([shipped_at, delivered_at]) FROM shipment
    UNION ALL SELECT started_at FROM web_session
    UNION ALL SELECT responded_at FROM nps_response
),
days (midnight) AS (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY)) FROM moments
)
SELECT replace(midnight::DATE::VARCHAR, '-', '')::INT AS date_key, midnight::DATE AS date,
       year(midnight)::INT AS year, quarter(midnight)::INT AS quarter, month(midnight)::INT AS month,
       month_name, left(midnight::VARCHAR, 7) AS year_month,
       make_date(year(midnight), month(midnight), 1) AS month_start, day(midnight)::INT AS day,
       isodow(midnight)::INT AS day_of_week,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][day_of_week] AS day_name,
       day_of_week > 5 AS is_weekend
FROM days JOIN month_names ON month_number = month(midnight)
