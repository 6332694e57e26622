-- The 18 text columns of source_rows, trimmed, with what their notations mean.
WITH trimmed AS (
    SELECT context, regexp_replace(COLUMNS(* EXCLUDE (context)), $outer_white_space, '', 'g')
    FROM source_rows
)
SELECT
    *,
    CASE WHEN regexp_full_match(lower(monto_estimado), $number_pattern)
        THEN try_cast(monto_estimado AS DOUBLE) END AS amount,
    coalesce(amount >= 0 AND amount < 1e11, false) AS kept,
    CASE
        WHEN amount IS NULL THEN 'Null amount'
        WHEN amount < 0 THEN 'Negative amount'
        WHEN amount >= 1e11 THEN 'Extreme amount (>=100B)'
    END AS removal_reason,
    -- DuckDB cannot cast text with many digits before a negative exponent.
    CASE WHEN kept THEN coalesce(try_cast(monto_estimado AS DECIMAL(18, 2)), amount::DECIMAL(18, 2))
        END AS cents,
    CASE WHEN regexp_full_match(codigo_unidad_compra, '[+-]?[0-9]+(\.0*)?')
        THEN try_cast(split_part(codigo_unidad_compra, '.', 1) AS BIGINT) END AS unit_code,
    CASE
        WHEN fecha_publicacion NOT LIKE '0000%'
            AND regexp_full_match(fecha_publicacion, $date_pattern)
        THEN try_cast(fecha_publicacion[:10] AS DATE)
    END AS published,
    MAP {'SI': true, 'SÍ': true, 'NO': false} AS flag_words,
    flag_words[upper(dirigido_mipymes)] AS is_mipymes,
    flag_words[upper(dirigido_mipymes_mujeres)] AS is_mipymes_women,
    flag_words[upper(compra_verde)] AS is_green_purchase,
    flag_words[upper(compra_conjunta)] AS is_joint_purchase
FROM trimmed
