"""Readers and writers for dumps, stage tables and upserted tables."""
