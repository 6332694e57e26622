SELECT
    codigo_proceso AS process_code,
    about.update_id AS update_id,
    codigo_unidad_compra AS unit_code,
    max(coalesce(unidad_compra, 'No especificado'))
        OVER (PARTITION BY codigo_unidad_compra) AS unit_name,
    coalesce(modalidad, 'No especificado') AS modality_name,
    coalesce(tipo_excepcion, 'No especificado') AS exception_type,
    coalesce(estado_proceso, 'Desconocido') AS status_name,
    fecha_publicacion AS publication_date, moneda AS currency, monto_estimado AS estimated_amount,
    dirigido_mipymes AS is_mipymes, dirigido_mipymes_mujeres AS is_mipymes_women,
    compra_verde AS is_green_purchase, compra_conjunta AS is_joint_purchase
FROM $staged_feed
WHERE about.kept AND about.fits AND codigo_proceso IS NOT NULL AND codigo_unidad_compra IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY codigo_proceso ORDER BY about.changed_at DESC, about.update_id DESC) = 1
