SELECT
    codigo_proceso, codigo_unidad_compra, unidad_compra, modalidad, tipo_excepcion, caratula,
    estado_proceso, moneda, amount AS monto_estimado, published AS fecha_publicacion,
    hora_publicacion, is_mipymes AS dirigido_mipymes, is_mipymes_women AS dirigido_mipymes_mujeres,
    objeto_proceso, decreto_presidencial, is_green_purchase AS compra_verde,
    is_joint_purchase AS compra_conjunta, url,
    year(published)::INT AS pub_year,
    month(published)::INT AS pub_month,
    quarter(published)::INT AS pub_quarter
FROM $trimmed_export
WHERE kept
