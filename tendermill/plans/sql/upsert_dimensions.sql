WITH stored AS (
    SELECT 'unit' AS dimension, unit_key AS stored_key, unit_code, unit_name AS member_name,
        NULL::VARCHAR AS exception_type
    FROM dim_purchasing_unit
    UNION ALL SELECT 'modality', modality_key, NULL, modality_name, exception_type FROM dim_modality
    UNION ALL SELECT 'status', status_key, NULL, status_name, NULL FROM dim_process_status
), taken AS (
    SELECT split_part(key_name, '_', 1) AS dimension, max(used_key) AS last_used_key
    FROM fact_procurement UNPIVOT (used_key FOR key_name IN (unit_key, modality_key, status_key))
    WHERE used_key <= 1::BIGINT << 62
    GROUP BY ALL
), merged AS (
    SELECT
        coalesce(stored.dimension, used.dimension) AS dimension,
        stored_key,
        coalesce(stored.unit_code, used.unit_code) AS unit_code,
        coalesce(used.member_name, stored.member_name) AS member_name,
        coalesce(stored.exception_type, used.exception_type) AS exception_type,
        CASE
            WHEN stored_key IS NULL THEN 'inserted'
            WHEN used.member_name <> stored.member_name THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM stored FULL JOIN $staging_members AS used
        ON stored.dimension = used.dimension
        AND coalesce(stored.unit_code::VARCHAR, stored.member_name)
            = coalesce(used.unit_code::VARCHAR, used.member_name)
        AND stored.exception_type IS NOT DISTINCT FROM used.exception_type
)
SELECT
    dimension,
    coalesce(
        stored_key,
        greatest(max(stored_key) OVER (PARTITION BY dimension), last_used_key, 0) + row_number()
            OVER (PARTITION BY dimension, action ORDER BY unit_code, member_name, exception_type)
    ) AS member_key,
    merged.* EXCLUDE (dimension)
FROM merged LEFT JOIN taken USING (dimension)
