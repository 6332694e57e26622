SELECT
    removal_reason,
    count(*) AS records,
    (sum(count(*)) OVER ())::BIGINT AS total_removed,
    row_number() OVER (ORDER BY records DESC, removal_reason)::INT AS position
FROM $trimmed_export
WHERE NOT kept
GROUP BY removal_reason
