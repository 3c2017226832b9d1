"""Writers: file-backed topics, changelogs, CSV exports and text archives."""
