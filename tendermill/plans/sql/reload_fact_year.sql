SELECT
    pub_year,
    pub_year IS NOT DISTINCT FROM 2024 AS reloaded,
    count(*) AS fact_rows,
    count(DISTINCT process_code) AS processes,
    count(DISTINCT unit_key) AS units,
    sum(estimated_amount) FILTER (currency = 'DOP') AS dop_total
FROM (
    SELECT * EXCLUDE (fact_id) FROM fact_procurement WHERE pub_year IS DISTINCT FROM 2024
    UNION ALL
    FROM $loadable_facts WHERE pub_year = 2024
)
GROUP BY pub_year
