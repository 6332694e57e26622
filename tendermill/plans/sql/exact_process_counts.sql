SELECT
    ['unit_year', 'unit', 'year', 'total'][grouping(unit_key, pub_year) + 1] AS level,
    unit_key, pub_year, count(*) AS fact_rows, count(DISTINCT process_code) AS processes
FROM fact_procurement
GROUP BY CUBE (unit_key, pub_year)
