WITH names AS (
    SELECT
        unit_code, own_unit_name AS unit_name, count(*) AS records,
        min(fecha_publicacion) AS first_date, max(fecha_publicacion) AS last_date
    FROM $staging_lookups
    WHERE unit_code IS NOT NULL
    GROUP BY unit_code, own_unit_name
)
SELECT
    *,
    unit_name = max(unit_name) OVER unit AS is_dimension_name,
    row_number() OVER (unit ORDER BY last_date DESC NULLS LAST, records DESC, unit_name) = 1
        AS is_latest
FROM names
WINDOW unit AS (PARTITION BY unit_code)
