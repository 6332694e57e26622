UNPIVOT (
    SELECT
        count(estimated_amount)
            FILTER (currency IS NULL OR currency NOT IN ('DOP', 'USD', 'EUR', 'GBP', 'COP', 'MXN'))
            AS "Amount without a known currency",
        count(*) FILTER (is_mipymes_women AND NOT is_mipymes)
            AS "For women's MiPyMEs but not for MiPyMEs",
        count(*) FILTER (pub_year IS DISTINCT FROM year(publication_date))
            AS "pub_year differs from the date",
        count(*) FILTER (pub_month IS DISTINCT FROM month(publication_date))
            AS "pub_month differs from the date",
        count(*) FILTER (pub_quarter IS DISTINCT FROM quarter(publication_date))
            AS "pub_quarter differs from the date"
    FROM fact_procurement
) ON COLUMNS(*) INTO NAME check_name VALUE records
