"""Models that impute missing values, segment buyers and forecast volume."""
