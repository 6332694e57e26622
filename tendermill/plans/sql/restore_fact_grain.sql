FROM fact_procurement QUALIFY fact_id = max(fact_id) OVER (PARTITION BY process_code)
