"""Market reports and indicators computed from the history tables."""
