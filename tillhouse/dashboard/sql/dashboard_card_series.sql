-- The headline cards of all channels and provinces, with tax, in every month with orders.
-- uses: dashboard_scorecard
SELECT *, period LIKE '2025-%' AS is_selected
FROM dashboard_scorecard
WHERE period LIKE '____-__' AND channel = 'Todos' AND province = 'Todas' AND tax_included
