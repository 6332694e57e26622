WITH ranked AS (
    SELECT
        row_number() OVER (ORDER BY count(*) DESC, modalidad)::INT AS position,
        modalidad,
        count(*) AS records
    FROM $trimmed_export
    WHERE kept
    GROUP BY modalidad
)
SELECT *, sum(records) OVER () / (SELECT sum(records) FROM ranked) AS top3_share
FROM ranked
WHERE position <= 3
