"""Spark jobs that follow programming-language trends across developer-community data."""
