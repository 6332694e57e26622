FROM $loaded_rows
