SELECT
    codigo_proceso AS process_code,
    unit_code, unit_name, modality_name, exception_type, status_name,
    fecha_publicacion AS publication_date, moneda AS currency, monto_estimado AS estimated_amount,
    dirigido_mipymes AS is_mipymes, dirigido_mipymes_mujeres AS is_mipymes_women,
    compra_verde AS is_green_purchase, compra_conjunta AS is_joint_purchase,
    objeto_proceso AS process_object, pub_year, pub_month, pub_quarter
FROM $staging_lookups
WHERE codigo_proceso IS NOT NULL AND unit_code IS NOT NULL
