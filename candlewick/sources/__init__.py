"""Readers for landed tables, raw feed payloads and exported CSV files."""
