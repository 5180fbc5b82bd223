"""Readers with declared schemas, landing validation and table sinks."""
