"""Message log, reading stores and daily tables: where jobs read and write."""
