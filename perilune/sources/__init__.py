"""Input readers and lake table storage."""
