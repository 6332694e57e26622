WITH banded AS (
    SELECT dop, ceil(100 * row_number() OVER (ORDER BY dop DESC) / count(*) OVER ())::INT AS band
    FROM $star
    WHERE dop >= 0
)
SELECT
    band,
    count(*) AS records,
    min(dop) AS min_amount,
    max(dop) AS max_amount,
    sum(dop) AS band_total,
    (sum(band_total) OVER (ORDER BY band))::DOUBLE / nullif(sum(band_total) OVER (), 0)
        AS cumulative_share
FROM banded
GROUP BY band
