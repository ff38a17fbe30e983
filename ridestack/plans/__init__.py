"""The ride-hailing model, from raw change logs to reports."""
