"""Jobs: each reads its tables from a folder and returns the result DataFrame."""
