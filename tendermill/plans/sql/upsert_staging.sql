WITH newest AS $newest_updates
FROM newest
UNION ALL
SELECT *, NULL FROM staging_procurement ANTI JOIN newest USING (codigo_proceso)
