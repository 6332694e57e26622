SELECT
    if(grouping(exception_type) = 1, 'modality', 'exception') AS level,
    modality_name, exception_type,
    count(*) AS records,
    count(DISTINCT process_code) AS processes,
    processes / (SELECT count(DISTINCT process_code) FROM fact_procurement) AS process_share,
    sum(dop) AS dop_total
FROM $star
GROUP BY GROUPING SETS ((modality_name), (modality_name, exception_type))
