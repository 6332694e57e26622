WITH RECURSIVE links AS (
    SELECT DISTINCT codigo_proceso AS code, nullif(url, '') AS url
    FROM $trimmed_export
    WHERE codigo_proceso <> ''
), reachable AS (
    SELECT code AS process_code, code AS other FROM links
    UNION
    SELECT process_code, linked.code
    FROM reachable
    JOIN links ON links.code = reachable.other
    JOIN links AS linked ON linked.url = links.url
)
SELECT process_code, min(other) AS cluster_code, count(*) AS cluster_size
FROM reachable
GROUP BY process_code
