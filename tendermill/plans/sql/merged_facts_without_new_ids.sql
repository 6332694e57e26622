WITH loaded AS $loadable_facts
SELECT * RENAME (fact_id AS kept_fact_id)
FROM fact_procurement ANTI JOIN loaded USING (process_code)
UNION ALL SELECT NULL, * FROM loaded
