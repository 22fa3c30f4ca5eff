"""Customer deduplication: audit the merges made by exact name matching and find the duplicates it misses."""
