SELECT
    sum(if(is_mipymes, 1, 0))::BIGINT AS mipymes_processes,
    (round(10000 * mipymes_processes / count(*)) / 100)::DECIMAL(10, 2) AS mipymes_share_pct,
    sum(if(is_mipymes_women, 1, 0))::BIGINT AS mipymes_women_processes,
    (round(10000 * mipymes_women_processes / count(*)) / 100)::DECIMAL(10, 2)
        AS mipymes_women_share_pct,
    sum(if(is_green_purchase, 1, 0))::BIGINT AS green_purchase_processes,
    (round(10000 * green_purchase_processes / count(*)) / 100)::DECIMAL(10, 2)
        AS green_purchase_share_pct,
    sum(if(is_joint_purchase, 1, 0))::BIGINT AS joint_purchase_processes,
    (round(10000 * joint_purchase_processes / count(*)) / 100)::DECIMAL(10, 2)
        AS joint_purchase_share_pct
FROM fact_procurement
