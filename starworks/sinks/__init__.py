"""sinks of the starworks package."""
