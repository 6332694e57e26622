WITH loadable AS (
    FROM $staged_feed
    WHERE about.kept AND about.fits
        AND codigo_proceso IS NOT NULL AND codigo_unidad_compra IS NOT NULL
),
changed AS (
    FROM loadable
    QUALIFY row_number()
        OVER (PARTITION BY codigo_proceso ORDER BY about.changed_at DESC, about.update_id DESC) = 1
),
names AS (
    SELECT unit_code, max(unit_name) AS unit_name
    FROM (
        SELECT unit_code, unit_name FROM dim_purchasing_unit
        UNION ALL
        SELECT codigo_unidad_compra, coalesce(unidad_compra, 'No especificado') FROM loadable
    )
    GROUP BY unit_code
),
facts AS (
    SELECT
        process_code, unit_code, modality_name, exception_type, status_name,
        publication_date, currency, estimated_amount,
        is_mipymes, is_mipymes_women, is_green_purchase, is_joint_purchase,
        process_object, pub_year, pub_month, pub_quarter
    FROM $star ANTI JOIN changed ON process_code = codigo_proceso
    UNION ALL
    SELECT
        codigo_proceso, codigo_unidad_compra, coalesce(modalidad, 'No especificado'),
        coalesce(tipo_excepcion, 'No especificado'), coalesce(estado_proceso, 'Desconocido'),
        fecha_publicacion, moneda, monto_estimado,
        dirigido_mipymes, dirigido_mipymes_mujeres, compra_verde, compra_conjunta,
        objeto_proceso, pub_year, pub_month, pub_quarter
    FROM changed
)
SELECT process_code, unit_code, unit_name, facts.* EXCLUDE (process_code, unit_code)
FROM facts LEFT JOIN names USING (unit_code)
