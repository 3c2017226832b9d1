"""Readers: tables, file-backed topics, XML and JSON dumps, log batches."""
