"""Batch pipeline: ingest to bronze, clean to silver, and build the star schema."""
