"""School attendance pipeline: fetched pages to landing folders to typed and history tables."""
