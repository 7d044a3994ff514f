"""Continuous ingest of sheet rows and continuously updated statistics."""
