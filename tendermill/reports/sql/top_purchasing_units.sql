SELECT
    unit_code, unit_name,
    row_number() OVER (ORDER BY count(*) DESC, unit_name, unit_code)::INT AS position,
    count(*) AS records,
    count(DISTINCT process_code) AS processes,
    sum(dop) AS dop_total,
    count(*) / (SELECT count(*) FROM fact_procurement) AS record_share
FROM $star
WHERE unit_code IS NOT NULL
GROUP BY unit_code, unit_name
QUALIFY position <= 10
