"""streaming of the starworks package."""
