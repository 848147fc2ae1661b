"""Declared schemas, table readers, curated tables and writers."""
