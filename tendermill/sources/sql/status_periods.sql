-- Each process's periods of one status.
WITH changes AS (
    SELECT codigo_proceso AS process_code, changed_at, update_id,
        coalesce(nullif(estado_proceso, ''), 'Desconocido') AS status_name
    FROM $trimmed_feed WHERE codigo_proceso <> ''
), starts AS (
    SELECT *, status_name IS DISTINCT FROM lag(status_name)
        OVER (PARTITION BY process_code ORDER BY changed_at, update_id) AS starts_period
    FROM changes
), numbered AS (
    SELECT *, sum(starts_period::INT)
        OVER (PARTITION BY process_code ORDER BY changed_at, update_id)::INT AS period_no
    FROM starts
), periods AS (
    SELECT process_code, period_no, status_name, min(changed_at) AS valid_from, count(*) AS updates
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER in_order AS valid_to, lead(status_name) OVER in_order AS next_status
FROM periods
WINDOW in_order AS (PARTITION BY process_code ORDER BY period_no)
