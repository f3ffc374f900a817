"""Completeness, plausibility and geometry of the tracked orbits."""
