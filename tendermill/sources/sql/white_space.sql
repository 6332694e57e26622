-- A pattern for a run of Unicode white space.
'[\t-\r\x1c-\x1f\x{85}\p{Z}]+'
