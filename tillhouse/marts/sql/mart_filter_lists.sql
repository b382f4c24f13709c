-- The members of the three filters.
-- uses: order_cells, month_names, code_members
WITH periods AS (
    SELECT period_type, period, min(order_date) AS first_order, count(DISTINCT month_number) AS months,
           first(month_name ORDER BY month_number) AS opening, last(month_name ORDER BY month_number) AS closing
    FROM order_cells JOIN month_names ON month_number = month(order_date)
    WHERE period_type <> 'total' GROUP BY ALL
),
members AS (
    SELECT 'mart_dim_period' AS list_name, period AS member,
           CASE WHEN period_type = 'month' THEN format('{} {}', opening, year(first_order))
                WHEN months = 12 THEN period
                ELSE lower(format('{} ({}–{})', period, opening[:3], closing[:3])) END AS label,
           period_type, date_trunc(period_type, first_order)::DATE AS period_start, length(period) AS tier
    FROM periods
    UNION ALL VALUES
        ('mart_dim_period', 'Todo', 'Todo el período', 'total', NULL, 0),
        ('mart_dim_channel', 'Todos', 'Todos', NULL, NULL, 0)
    UNION ALL
    SELECT 'mart_dim_channel', code, description, NULL, NULL, member_key
    FROM code_members WHERE list_name = 'dim_channel'
    UNION ALL
    SELECT DISTINCT 'mart_dim_province', province, province, NULL, NULL, if(province = 'Todas', 0, 1) FROM order_cells
)
SELECT * EXCLUDE (tier), rank() OVER (PARTITION BY list_name ORDER BY tier, member)::INT AS sort_order FROM members
