"""Input table readers and durable table storage."""
