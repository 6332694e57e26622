SELECT * EXCLUDE (about) FROM $staged_export WHERE about.kept AND about.fits
