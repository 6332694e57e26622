-- The records of the cleaned files that a load accepts, in staging's columns.
WITH archive AS (FROM processed_csv),
whole AS (
    SELECT *, list_transform(
        list_prepend(codigo_unidad_compra, context.date_parts),
        lambda text: CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.0*)?')
            THEN try_cast(split_part(text, '.', 1) AS BIGINT) END
    ) AS numbers
    FROM $csv_rows
    WHERE context.has_source_columns AND context.has_date_parts AND NOT context.malformed
        AND $text_fits
)
SELECT
    * EXCLUDE (context, numbers) REPLACE (
        numbers[1] AS codigo_unidad_compra,
        CASE WHEN regexp_full_match(
            lower(monto_estimado), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?'
        ) THEN try_cast(monto_estimado AS DECIMAL(18, 2)) END AS monto_estimado,
        CASE WHEN fecha_publicacion NOT LIKE '0000%' AND regexp_full_match(
            fecha_publicacion, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
        ) THEN try_cast(fecha_publicacion[:10] AS DATE) END AS fecha_publicacion,
        MAP {'True': true, 'False': false}[dirigido_mipymes] AS dirigido_mipymes,
        MAP {'True': true, 'False': false}[dirigido_mipymes_mujeres] AS dirigido_mipymes_mujeres,
        MAP {'True': true, 'False': false}[compra_verde] AS compra_verde,
        MAP {'True': true, 'False': false}[compra_conjunta] AS compra_conjunta
    ),
    try_cast(numbers[2] AS INT) AS pub_year,
    try_cast(numbers[3] AS INT) AS pub_month,
    try_cast(numbers[4] AS INT) AS pub_quarter
FROM whole
