"""Structured Streaming jobs: the event builder, the event-to-table job and live metrics."""
