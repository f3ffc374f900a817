"""Parse raw API responses into typed vectors and events, and join them by time."""
