"""sources of the starworks package."""
