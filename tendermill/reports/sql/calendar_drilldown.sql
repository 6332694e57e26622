SELECT
    CASE grouping(pub_year, pub_quarter, pub_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    pub_year, pub_quarter, pub_month,
    count(DISTINCT process_code) AS processes,
    sum(dop) AS dop_total,
    median(dop::DOUBLE) AS dop_median,
    count(DISTINCT process_code) FILTER (is_mipymes) / greatest(processes, 1) AS mipymes_share
FROM $star
GROUP BY ROLLUP (pub_year, pub_quarter, pub_month)
