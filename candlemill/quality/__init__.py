"""Data quality reports on the completeness and reliability of the feed and the stored bars."""
