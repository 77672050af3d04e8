"""DataFrame operators of the encounter-detection workflow."""
