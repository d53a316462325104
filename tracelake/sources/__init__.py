"""Telemetry input and export formats."""
