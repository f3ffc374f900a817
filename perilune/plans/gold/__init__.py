"""Gold layer: the mission timeline and dashboard tables."""
