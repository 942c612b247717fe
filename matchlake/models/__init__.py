"""Models trained on the match table: forecasts, imputation of missing metrics, and player profiles."""
