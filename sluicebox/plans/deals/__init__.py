"""Sales deals, ingested as a full record for each version."""
