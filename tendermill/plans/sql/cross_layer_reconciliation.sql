WITH export AS (
    SELECT *, moneda = 'DOP' AS in_dop FROM $staged_export WHERE about.kept
), cleaned AS (
    SELECT [
        count(*) FILTER (in_dop),
        coalesce(sum(about.amount) FILTER (in_dop), 0),
        avg(about.amount) FILTER (in_dop),
        median(about.amount) FILTER (in_dop),
        count(*) FILTER (in_dop) / greatest(count(*), 1)
    ] AS of_cleaned
    FROM export
), star AS (
    SELECT
        [
            count(*) FILTER (in_dop),
            (sum(monto_estimado) FILTER (in_dop))::DOUBLE,
            avg(monto_estimado) FILTER (in_dop),
            median(monto_estimado::DOUBLE) FILTER (in_dop),
            count(*) FILTER (in_dop) / nullif(count(*), 0)
        ] AS of_star,
        count(DISTINCT codigo_proceso) FILTER (in_dop) AS dop_codes,
        count(DISTINCT codigo_proceso) AS codes
    FROM export
    WHERE about.fits AND codigo_proceso IS NOT NULL AND codigo_unidad_compra IS NOT NULL
), layers AS (
    SELECT
        unnest(['dop_count', 'dop_total', 'dop_mean', 'dop_median', 'dop_share']) AS metric,
        unnest(of_cleaned) AS cleaned_value,
        unnest(of_star) AS star_value,
        unnest([dop_codes::DOUBLE] || of_star[2:4] || [dop_codes / nullif(codes, 0)])
            AS measure_value
    FROM cleaned POSITIONAL JOIN star
)
SELECT *, cleaned_value + star_value + measure_value IS NOT NULL
    AND greatest(cleaned_value, star_value, measure_value)
        - least(cleaned_value, star_value, measure_value) < if(metric = 'dop_share', 0.0001, 0.01)
    AS agrees
FROM layers
