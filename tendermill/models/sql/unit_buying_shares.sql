SELECT
    unit_code,
    count(*) AS fact_rows,
    avg(if(is_mipymes, 1, 0)) AS mipymes_share,
    avg(if(dop >= 1000000, 1, 0)) AS large_share,
    avg(if(process_object = 'Suministros', 1, 0)) AS supplies_share
FROM $star
WHERE unit_code IS NOT NULL
GROUP BY unit_code
