WITH RECURSIVE names AS (
    SELECT
        codigo_unidad_compra AS unit_code,
        upper(trim(regexp_replace(unidad_compra, $white_space, ' ', 'g'))) AS name,
        count(*) AS records
    FROM staging_procurement
    WHERE codigo_unidad_compra IS NOT NULL
    GROUP BY ALL
), reachable AS (
    SELECT unit_code, unit_code AS other FROM names
    UNION
    SELECT reachable.unit_code, linked.unit_code
    FROM reachable
    JOIN names ON names.unit_code = reachable.other
    JOIN names AS linked ON linked.name = names.name
    WHERE names.name NOT IN ('', 'NO ESPECIFICADO')
)
SELECT
    reachable.unit_code,
    min(other) AS institution_code,
    count(DISTINCT other) AS institution_codes,
    sum(records)::BIGINT AS institution_rows
FROM reachable JOIN names ON names.unit_code = reachable.other
GROUP BY reachable.unit_code
