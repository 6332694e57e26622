-- Every row of source_rows in staging's 21 columns, followed by what else is known about it.
WITH present AS (
    SELECT
        context, kept, amount, cents, unit_code, published,
        is_mipymes, is_mipymes_women, is_green_purchase, is_joint_purchase,
        CASE WHEN COLUMNS($text_columns) NOT IN $missing_words THEN COLUMNS($text_columns) END
    FROM $trimmed_rows
)
SELECT
    codigo_proceso, unit_code AS codigo_unidad_compra, unidad_compra, modalidad, tipo_excepcion,
    caratula, estado_proceso, moneda, cents AS monto_estimado, published AS fecha_publicacion,
    hora_publicacion, is_mipymes AS dirigido_mipymes, is_mipymes_women AS dirigido_mipymes_mujeres,
    objeto_proceso, decreto_presidencial, is_green_purchase AS compra_verde,
    is_joint_purchase AS compra_conjunta, url,
    year(published)::INT AS pub_year,
    month(published)::INT AS pub_month,
    quarter(published)::INT AS pub_quarter,
    struct_insert(
        context,
        kept := kept,
        fits := $text_fits,
        amount := amount,
        unit_text := present.codigo_unidad_compra
    ) AS about
FROM present
