"""functions of the starworks package."""
