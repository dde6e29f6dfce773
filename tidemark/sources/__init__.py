"""Readers and decoders: stored tables, landed change records, the event topic, address files."""
