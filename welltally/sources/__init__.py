"""Readers of the raw inputs, stage tables and output sinks."""
