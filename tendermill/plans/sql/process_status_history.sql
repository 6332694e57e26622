SELECT
    process_code, period_no, status_name, valid_from, valid_to, valid_to IS NULL AS is_current,
    updates
FROM $status_periods
