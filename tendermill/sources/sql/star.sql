-- Every fact with its dimension attributes and, if it is in DOP, its amount as dop.
SELECT *, CASE WHEN currency = 'DOP' THEN estimated_amount END AS dop
FROM fact_procurement
LEFT JOIN dim_purchasing_unit USING (unit_key)
LEFT JOIN dim_modality USING (modality_key)
LEFT JOIN dim_process_status USING (status_key)
