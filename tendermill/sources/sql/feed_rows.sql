-- Each update of the change feed once, with its id and times as context.
SELECT DISTINCT
    struct_pack(update_id, changed_at, exported_at) AS context,
    * EXCLUDE (update_id, changed_at, exported_at)
FROM process_updates
