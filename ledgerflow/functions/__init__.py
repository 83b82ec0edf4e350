"""Column-level building blocks: JSON payload codecs, text forms and exact sums."""
