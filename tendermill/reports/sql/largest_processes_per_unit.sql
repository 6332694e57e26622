SELECT
    unit_code, pub_year,
    row_number() OVER (unit_year ORDER BY dop DESC, fact_id)::INT AS position,
    unit_name, fact_id, process_code, estimated_amount,
    dop::DOUBLE / sum(dop) OVER unit_year AS share_of_unit_year
FROM $star
WHERE dop > 0 AND pub_year IS NOT NULL AND unit_code IS NOT NULL
WINDOW unit_year AS (PARTITION BY unit_code, pub_year)
QUALIFY position <= 3
