WITH figures AS (
    SELECT
        count(*) AS raw_rows, count(*) FILTER (kept) AS kept_rows, count(dop) AS dop_rows,
        coalesce(sum(dop), 0) AS total, avg(dop) AS mean, median(dop) AS median
    FROM (SELECT kept, if(kept AND moneda = 'DOP', amount, NULL) AS dop FROM $trimmed_export)
)
SELECT kpis.* FROM figures, LATERAL (VALUES
    ('Cleaned records', kept_rows::DOUBLE),
    ('DOP records', dop_rows),
    ('DOP record share', dop_rows / greatest(kept_rows, 1)),
    ('Total DOP estimated amount', total),
    ('Average DOP estimated amount', mean),
    ('Median DOP estimated amount', median),
    ('DOP mean / median ratio', mean / nullif(median, 0)),
    ('ETL retention', kept_rows / greatest(raw_rows, 1))
) AS kpis(metric, value)
