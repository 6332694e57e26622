SELECT
    slice,
    member,
    count(DISTINCT process_code) AS total_processes,
    sum(dop) AS dop_total,
    avg(dop) AS dop_mean,
    median(dop::DOUBLE) AS dop_median,
    count(DISTINCT process_code) FILTER (currency = 'DOP') / total_processes AS dop_share,
    count(DISTINCT process_code) FILTER (is_mipymes) / total_processes AS mipymes_share,
    count(DISTINCT process_code) FILTER (is_mipymes) AS mipymes_processes,
    count(DISTINCT process_code) FILTER (is_mipymes_women) AS mipymes_women_processes,
    count(DISTINCT process_code) FILTER (is_green_purchase) AS green_processes,
    count(DISTINCT process_code) FILTER (is_joint_purchase) AS joint_processes
FROM (
    SELECT
        *,
        unnest(['total', 'year', 'modality', 'status', 'unit']) AS slice,
        unnest([NULL, pub_year::VARCHAR, modality_name, status_name, unit_code::VARCHAR]) AS member
    FROM $star
)
GROUP BY slice, member
