WITH cells AS (
    SELECT column_name, regexp_replace(written, $outer_white_space, '', 'g') AS cell
    FROM raw_processes UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    CASE
        WHEN cell IS NULL OR cell IN $missing_words THEN 'missing'
        WHEN upper(cell) IN ('SI', 'SÍ', 'NO') THEN 'flag'
        WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.0*)?')
            AND try_cast(split_part(cell, '.', 1) AS BIGINT) IS NOT NULL THEN 'whole number'
        WHEN regexp_full_match(lower(cell), $number_pattern) THEN 'number'
        WHEN regexp_full_match(cell, $date_pattern) AND cell NOT LIKE '0000%'
            AND try_cast(cell[:10] AS DATE) IS NOT NULL THEN 'date'
        ELSE 'text'
    END AS notation,
    count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM cells
GROUP BY column_name, notation
