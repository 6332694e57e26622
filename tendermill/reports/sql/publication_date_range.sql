SELECT
    min(published) AS first_date,
    max(published) AS last_date,
    count(published) AS readable_dates,
    count(*) FILTER (fecha_publicacion IS NOT NULL AND published IS NULL) AS unreadable_dates,
    count(*) FILTER (fecha_publicacion IS NULL) AS null_dates
FROM $trimmed_export
