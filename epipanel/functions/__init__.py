"""Column expressions used throughout the package."""
