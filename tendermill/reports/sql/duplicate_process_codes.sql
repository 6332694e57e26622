SELECT
    process_code,
    count(*) AS fact_rows,
    count(DISTINCT (
        unit_key, modality_key, status_key, publication_date, currency, estimated_amount,
        is_mipymes, is_mipymes_women, is_green_purchase, is_joint_purchase, process_object,
        pub_year, pub_month, pub_quarter
    )) AS versions,
    min(fact_id) AS first_fact_id,
    max(fact_id) AS last_fact_id,
    coalesce(sum(dop) FILTER (fact_id < last_id), 0) AS excess_dop_amount
FROM (SELECT *, max(fact_id) OVER (PARTITION BY process_code) AS last_id FROM $star)
GROUP BY process_code
HAVING fact_rows > 1
