-- The records of archive, split into fields, each beside the names in its file's header.
WITH marked AS (
    SELECT *, record_no = min(record_no) OVER (PARTITION BY file_id) AS is_header FROM archive
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(
            if(is_header, regexp_replace(record_text, '^\x{feff}', ''), record_text) || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1
        ),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM marked
)
SELECT split.file_id, split.is_header, split.fields, header.fields AS names
FROM split JOIN split AS header ON header.file_id = split.file_id AND header.is_header
WHERE split.is_header OR split.record_text <> ''
