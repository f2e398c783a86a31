"""Per-row enrichment of the primary listing feed (cleaning, keys, sizes, tags)."""
