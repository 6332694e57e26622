WITH archive AS (FROM export_csv), source_rows AS $csv_rows, judged AS (
    SELECT about.file_id AS file_id, moneda, monto_estimado, CASE
        WHEN NOT about.has_source_columns THEN 'refused'
        WHEN about.malformed THEN 'malformed'
        WHEN NOT about.kept THEN 'bad_amount'
        WHEN NOT about.fits THEN 'too_long'
        ELSE 'loaded'
    END AS outcome
    FROM $staged_rows
), files AS (
    SELECT file_id, list_has_all(names, $source_header) AS accepted
    FROM $csv_records WHERE is_header
)
SELECT
    file_id,
    accepted,
    count(outcome) AS records,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'bad_amount') AS bad_amount,
    count(*) FILTER (outcome = 'too_long') AS too_long,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    coalesce(sum(monto_estimado) FILTER (outcome = 'loaded' AND moneda = 'DOP'), 0) AS dop_total
FROM files LEFT JOIN judged USING (file_id)
GROUP BY file_id, accepted
