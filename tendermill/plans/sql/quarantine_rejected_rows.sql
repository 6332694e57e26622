SELECT context.*, removal_reason FROM $trimmed_export WHERE NOT kept
