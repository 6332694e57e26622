SELECT
    pub_year, count(*) AS fact_rows, count(DISTINCT process_code) AS processes,
    sum(dop) AS dop_total
FROM $star
GROUP BY pub_year
