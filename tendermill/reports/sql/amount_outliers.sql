WITH judged AS (
    SELECT
        fact_id, process_code, modality_name, pub_year, estimated_amount,
        count(*) OVER peers AS peer_rows,
        quantile_cont(dop::DECIMAL(30, 4), 0.25) OVER peers AS q1,
        quantile_cont(dop::DECIMAL(30, 4), 0.75) OVER peers AS q3
    FROM $star
    WHERE dop IS NOT NULL
    WINDOW peers AS (PARTITION BY modality_name, pub_year)
)
SELECT * REPLACE (q1::DOUBLE AS q1, q3::DOUBLE AS q3), (q3 + 3 * (q3 - q1))::DOUBLE AS upper_fence
FROM judged
WHERE estimated_amount > q3 + 3 * (q3 - q1)
