"""Native column expressions used across the library."""
