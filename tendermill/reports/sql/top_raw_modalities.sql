SELECT
    modalidad,
    count(*) AS records,
    row_number() OVER (ORDER BY records DESC, modalidad)::INT AS position
FROM raw_processes
WHERE modalidad IS NOT NULL
GROUP BY modalidad
QUALIFY position <= 10
