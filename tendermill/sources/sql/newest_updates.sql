-- The newest usable update of each process, in staging's columns.
SELECT * EXCLUDE (about), about.update_id AS update_id
FROM $staged_feed
WHERE about.kept AND about.fits AND codigo_proceso IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY codigo_proceso ORDER BY about.changed_at DESC, about.update_id DESC) = 1
