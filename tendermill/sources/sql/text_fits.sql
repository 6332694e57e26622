-- Whether all of a row's text is within staging's length limits.
greatest(
    length(codigo_proceso), length(modalidad), length(estado_proceso), length(objeto_proceso),
    length(decreto_presidencial), 0
) <= 255
AND greatest(length(unidad_compra), length(tipo_excepcion), 0) <= 500
AND greatest(length(moneda), length(hora_publicacion), 0) <= 50
