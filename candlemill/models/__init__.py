"""Statistical models fitted on the history tables."""
