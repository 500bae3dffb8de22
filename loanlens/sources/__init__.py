"""Declared schemas, readers and the curated-table upsert for raw extracts."""
