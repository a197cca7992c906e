"""Data sources and sinks: input directories, stored tables, message brokers and databases."""
