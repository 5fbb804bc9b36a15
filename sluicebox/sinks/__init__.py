"""Writers for files, catalog tables and incrementally loaded tables."""
