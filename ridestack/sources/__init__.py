"""Sources: parsed change-log tables, landed NDJSON lines and zip archives."""
