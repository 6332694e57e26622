WITH spellings AS (
    SELECT column_name, spelling, count(*) AS records
    FROM (
        UNPIVOT staging_procurement
        ON unidad_compra, modalidad, tipo_excepcion, estado_proceso, moneda, objeto_proceso
        INTO NAME column_name VALUE spelling
    )
    GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(records) OVER alike AS usual_records
FROM spellings
WINDOW alike AS (
    PARTITION BY column_name, upper(trim(regexp_replace(spelling, $white_space, ' ', 'g')))
    ORDER BY records DESC, spelling
)
QUALIFY spelling != usual_spelling
