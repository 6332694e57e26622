WITH cells AS (
    SELECT
        pub_year, currency, is_mipymes,
        count(DISTINCT process_code) AS codes,
        sum(estimated_amount) AS total,
        avg(estimated_amount) AS mean,
        median(estimated_amount::DOUBLE) AS median
    FROM fact_procurement
    GROUP BY ALL
)
SELECT
    own.pub_year, own.currency, own.is_mipymes,
    own.codes AS total_processes,
    dop.total AS dop_total,
    dop.mean AS dop_mean,
    dop.median AS dop_median,
    coalesce(dop.codes, 0) / own.codes AS dop_share,
    coalesce(flagged.codes, 0) AS mipymes_processes,
    coalesce(flagged.codes, 0) / own.codes AS mipymes_share
FROM cells AS own
LEFT JOIN cells AS dop ON dop.currency = 'DOP'
    AND dop.pub_year IS NOT DISTINCT FROM own.pub_year
    AND dop.is_mipymes IS NOT DISTINCT FROM own.is_mipymes
LEFT JOIN cells AS flagged ON flagged.is_mipymes
    AND flagged.pub_year IS NOT DISTINCT FROM own.pub_year
    AND flagged.currency IS NOT DISTINCT FROM own.currency
