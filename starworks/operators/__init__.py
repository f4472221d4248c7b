"""operators of the starworks package."""
