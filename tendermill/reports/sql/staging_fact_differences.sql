WITH codes AS (
    SELECT
        process_code,
        count(*) FILTER (staged) AS staging_rows,
        count(*) FILTER (NOT staged) AS fact_rows,
        coalesce(sum(amount) FILTER (staged AND currency = 'DOP'), 0) AS staging_dop_total,
        coalesce(sum(amount) FILTER (NOT staged AND currency = 'DOP'), 0) AS fact_dop_total
    FROM (
        SELECT process_code, currency, estimated_amount AS amount, false AS staged
        FROM fact_procurement
        UNION ALL
        SELECT codigo_proceso, moneda, monto_estimado, true FROM staging_procurement
    )
    GROUP BY process_code
)
SELECT
    process_code,
    CASE
        WHEN fact_rows = 0 THEN 'only_staging'
        WHEN staging_rows = 0 THEN 'only_fact'
        WHEN staging_rows <> fact_rows THEN 'row_count'
        ELSE 'amount'
    END AS finding,
    * EXCLUDE (process_code)
FROM codes
WHERE staging_rows <> fact_rows OR staging_dop_total <> fact_dop_total
