"""plans of the starworks package."""
