WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(publication_date)), 1, 1),
        make_date(year(max(publication_date)), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS cal_date
    FROM fact_procurement
)
SELECT
    cal_date,
    strftime(cal_date, '%Y%m%d')::INT AS date_key,
    year(cal_date)::INT AS cal_year,
    quarter(cal_date)::INT AS cal_quarter,
    month(cal_date)::INT AS cal_month,
    day(cal_date)::INT AS cal_day,
    isodow(cal_date)::INT AS iso_weekday,
    week(cal_date)::INT AS iso_week,
    isodow(cal_date) > 5 AS is_weekend,
    count(fact_id) AS fact_rows
FROM days LEFT JOIN fact_procurement ON publication_date = cal_date
GROUP BY cal_date
