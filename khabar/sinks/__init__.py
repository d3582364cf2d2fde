"""Writers: files, broker topics and keyed tables."""
