"""Structured Streaming jobs: status changes, cancellation audit, monthly counts, quarantine."""
