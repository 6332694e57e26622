SELECT
    unit_code,
    count(*) AS records,
    count(*) FILTER (NOT kept) AS rejected_rows,
    count(*) FILTER (published IS NULL) AS bad_date_rows,
    count(*) FILTER (
        upper(dirigido_mipymes) NOT IN ('SI', 'SÍ', 'NO')
        OR upper(dirigido_mipymes_mujeres) NOT IN ('SI', 'SÍ', 'NO')
        OR upper(compra_verde) NOT IN ('SI', 'SÍ', 'NO')
        OR upper(compra_conjunta) NOT IN ('SI', 'SÍ', 'NO')
    ) AS bad_flag_rows,
    count(*) FILTER (coalesce(codigo_proceso, '') = '') AS missing_code_rows,
    records - missing_code_rows - count(DISTINCT nullif(codigo_proceso, '')) AS repeated_code_rows,
    count(DISTINCT nullif(unidad_compra, '')) AS unit_names
FROM $trimmed_export
GROUP BY unit_code
