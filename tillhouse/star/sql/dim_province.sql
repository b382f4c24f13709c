-- Provinces in the order of their ids, and the unknown one.
SELECT *, MAP {'BA': 'AR-B', 'CBA': 'AR-X', 'SF': 'AR-S', 'MZA': 'AR-M'}[code] AS iso_code, 'Argentina' AS country_name
FROM (
    SELECT rank() OVER (ORDER BY province_id)::INT AS province_key, province_id, name, code FROM province
    UNION ALL
    SELECT -1, -1, 'Desconocida', NULL
)
