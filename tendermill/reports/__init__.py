"""Read-only reports on the export, the cleaned data, staging and the star schema."""
