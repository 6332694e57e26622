-- The data records of archive, with their values by name and missing words as null.
WITH present AS (
    SELECT *, list_transform(fields, lambda cell: if(cell IN $missing_words, NULL, cell)) AS cells
    FROM $csv_records
    WHERE NOT is_header
)
SELECT
    {'file_id': file_id,
     'has_source_columns': list_has_all(names, $source_header),
     'has_date_parts': list_has_all(names, ['YEAR', 'MONTH', 'QUARTER']),
     'malformed': len(fields) > len(names),
     'date_parts': list_transform(
         ['YEAR', 'MONTH', 'QUARTER'], lambda name: cells[list_position(names, name)]
     )} AS context,
    cells[list_position(names, 'CODIGO_PROCESO')] AS codigo_proceso,
    cells[list_position(names, 'CODIGO_UNIDAD_COMPRA')] AS codigo_unidad_compra,
    cells[list_position(names, 'UNIDAD_COMPRA')] AS unidad_compra,
    cells[list_position(names, 'MODALIDAD')] AS modalidad,
    cells[list_position(names, 'TIPO_EXCEPCION')] AS tipo_excepcion,
    cells[list_position(names, 'CARATULA')] AS caratula,
    cells[list_position(names, 'ESTADO_PROCESO')] AS estado_proceso,
    cells[list_position(names, 'MONEDA')] AS moneda,
    cells[list_position(names, 'MONTO_ESTIMADO')] AS monto_estimado,
    cells[list_position(names, 'FECHA_PUBLICACION')] AS fecha_publicacion,
    cells[list_position(names, 'HORA_PUBLICACION')] AS hora_publicacion,
    cells[list_position(names, 'DIRIGIDO_MIPYMES')] AS dirigido_mipymes,
    cells[list_position(names, 'DIRIGIDO_MIPYMES_MUJERES')] AS dirigido_mipymes_mujeres,
    cells[list_position(names, 'OBJETO_PROCESO')] AS objeto_proceso,
    cells[list_position(names, 'DECRETO_PRESIDENCIAL')] AS decreto_presidencial,
    cells[list_position(names, 'COMPRA_VERDE')] AS compra_verde,
    cells[list_position(names, 'COMPRA_CONJUNTA')] AS compra_conjunta,
    cells[list_position(names, 'URL')] AS url
FROM present
