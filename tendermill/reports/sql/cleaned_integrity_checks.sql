WITH cleaned AS (FROM $trimmed_export WHERE kept), checks(check_name, records) AS (
    SELECT 'Duplicated process codes', coalesce(sum(copies - 1), 0)::BIGINT
    FROM (SELECT count(*) AS copies FROM cleaned GROUP BY codigo_proceso)
    UNION ALL SELECT 'Null process codes', count(*) FROM cleaned WHERE codigo_proceso IS NULL
    UNION ALL SELECT 'Negative cleaned amounts', count(*) FROM cleaned WHERE amount < 0
    UNION ALL SELECT 'Null cleaned amounts', count(*) FROM cleaned WHERE amount IS NULL
    UNION ALL SELECT 'Extreme cleaned amounts (>=100B)', count(*) FROM cleaned WHERE amount >= 1e11
)
SELECT *, records = 0 AS passed FROM checks
