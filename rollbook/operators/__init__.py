"""DataFrame-to-DataFrame operators on keyed record tables."""
