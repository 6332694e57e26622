-- The staging rows that the stored dimensions can map, as facts without an id.
SELECT
    codigo_proceso AS process_code, unit_key, modality_key, status_key,
    fecha_publicacion AS publication_date, moneda AS currency, monto_estimado AS estimated_amount,
    dirigido_mipymes AS is_mipymes, dirigido_mipymes_mujeres AS is_mipymes_women,
    compra_verde AS is_green_purchase, compra_conjunta AS is_joint_purchase,
    objeto_proceso AS process_object, pub_year, pub_month, pub_quarter
FROM $staging_lookups
JOIN dim_purchasing_unit USING (unit_code)
JOIN (
    SELECT modality_name, exception_type, min(modality_key) AS modality_key
    FROM dim_modality GROUP BY ALL
) USING (modality_name, exception_type)
JOIN dim_process_status USING (status_name)
WHERE codigo_proceso IS NOT NULL
