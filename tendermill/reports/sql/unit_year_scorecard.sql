WITH facts AS (
    FROM $star WHERE unit_code IS NOT NULL AND pub_year IS NOT NULL
), years AS (
    SELECT
        unit_code, pub_year, unit_name,
        count(DISTINCT process_code) AS processes,
        sum(dop) AS dop_total,
        median(dop::DOUBLE) AS dop_median,
        count(DISTINCT process_code) FILTER (is_mipymes) / processes AS mipymes_share
    FROM facts
    GROUP BY unit_code, pub_year, unit_name
), leaders AS (
    SELECT unit_code, pub_year, modality_name AS top_modality
    FROM facts
    WHERE modality_name IS NOT NULL
    GROUP BY unit_code, pub_year, modality_name
    QUALIFY row_number()
        OVER (PARTITION BY unit_code, pub_year ORDER BY count(*) DESC, modality_name) = 1
)
SELECT
    unit_code, pub_year, unit_name, processes,
    coalesce((
        SELECT other.processes FROM years AS other
        WHERE other.unit_code = years.unit_code AND other.pub_year = years.pub_year::BIGINT - 1
    ), 0) AS previous_processes,
    dop_total, dop_median, mipymes_share, top_modality,
    CASE WHEN dop_total IS NOT NULL THEN 1 + (
        SELECT count(*) FROM years AS other
        WHERE other.pub_year = years.pub_year AND other.dop_total > years.dop_total
    ) END::INT AS amount_rank
FROM years LEFT JOIN leaders USING (unit_code, pub_year)
