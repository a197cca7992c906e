"""Batch jobs that load bars from the feed into the marts and run table maintenance."""
