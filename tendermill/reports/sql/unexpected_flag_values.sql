SELECT
    flag_column,
    flag_value,
    row_number() OVER (PARTITION BY flag_column ORDER BY flag_value)::INT AS position,
    count(*) AS records
FROM (SELECT upper(COLUMNS('^(dirigido|compra)_')) FROM $trimmed_export)
UNPIVOT (flag_value FOR flag_column IN (COLUMNS(*)))
WHERE flag_value NOT IN ('SI', 'SÍ', 'NO')
GROUP BY flag_column, flag_value
QUALIFY position <= 10
