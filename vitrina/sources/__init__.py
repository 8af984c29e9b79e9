"""Readers and writers: page tables, the JSON-lines listing log and the CSV export."""
