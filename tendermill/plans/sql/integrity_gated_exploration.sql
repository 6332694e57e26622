WITH delivered AS (SELECT codigo_proceso AS code, moneda, amount FROM $trimmed_export WHERE kept),
explored AS (
    SELECT 'delivered' AS attempt, * FROM delivered
    UNION ALL
    SELECT 'screened', * FROM delivered
    WHERE code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY code) = 1
), figures AS (
    SELECT
        attempt,
        count(amount) AS cleaned_rows,
        cleaned_rows - count(code) AS null_codes,
        cleaned_rows - count(DISTINCT code) - least(null_codes, 1) AS duplicate_codes,
        duplicate_codes + null_codes = 0 AS published,
        count(amount) FILTER (moneda = 'DOP') AS in_dop,
        coalesce(sum(amount) FILTER (moneda = 'DOP'), 0) AS total,
        median(amount) FILTER (moneda = 'DOP') AS middle
    FROM (VALUES ('delivered'), ('screened')) AS attempts(attempt)
    LEFT JOIN explored USING (attempt)
    GROUP BY attempt
)
SELECT
    attempt, cleaned_rows, duplicate_codes, null_codes,
    concat_ws(
        ', ',
        if(duplicate_codes > 0, 'Duplicated process codes', NULL),
        if(null_codes > 0, 'Null process codes', NULL)
    ) AS failed_checks,
    published,
    if(published, in_dop, NULL) AS dop_rows,
    if(published, total, NULL) AS dop_total,
    if(published, middle, NULL) AS dop_median
FROM figures
