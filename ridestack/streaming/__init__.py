"""Continuous landing of change-log lines."""
