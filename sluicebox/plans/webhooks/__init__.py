"""Marketing events from the webhook queue."""
