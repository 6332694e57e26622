SELECT
    count(*) AS raw_rows,
    count(*) FILTER (amount IS NULL) AS null_amounts,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (amount >= 1e11) AS extreme_amounts,
    count(*) FILTER (amount = 0) AS zero_amounts,
    null_amounts + negative_amounts + extreme_amounts AS removed_rows,
    raw_rows - removed_rows AS cleaned_rows,
    (round(1000000 * cleaned_rows / nullif(raw_rows, 0)) / 10000)::DECIMAL(7, 4) AS retention_pct
FROM $trimmed_export
