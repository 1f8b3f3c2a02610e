"""Table-level steps: cleaning, keys, dimensions, fact, lookups, checks and profiles."""
