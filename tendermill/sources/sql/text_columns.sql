-- The source columns that are still text after cleaning.
[
    'codigo_proceso', 'codigo_unidad_compra', 'unidad_compra', 'modalidad', 'tipo_excepcion',
    'caratula', 'estado_proceso', 'moneda', 'hora_publicacion', 'objeto_proceso',
    'decreto_presidencial', 'url'
]
