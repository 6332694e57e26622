WITH cleaned AS (FROM $trimmed_export WHERE kept), members AS (
    SELECT
        count(DISTINCT unit_code) AS "Purchasing units",
        count(DISTINCT modalidad) AS "Procurement modalities",
        count(DISTINCT estado_proceso) AS "Process statuses"
    FROM cleaned
), flags AS (
    SELECT
        count(*) FILTER (is_mipymes) AS "Processes marked for MiPyMEs",
        count(*) FILTER (is_mipymes_women) AS "Processes marked for MiPyMEs women",
        count(*) FILTER (is_green_purchase) AS "Green-purchase records",
        count(*) FILTER (is_joint_purchase) AS "Joint-purchase records"
    FROM cleaned
)
SELECT *, NULL::DOUBLE AS share FROM members UNPIVOT (records FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT *, records / (SELECT nullif(count(*), 0) FROM cleaned)
FROM flags UNPIVOT (records FOR metric IN (COLUMNS(*)))
