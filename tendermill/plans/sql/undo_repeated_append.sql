SELECT *, count(*) AS copies FROM staging_procurement GROUP BY ALL
