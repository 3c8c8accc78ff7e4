"""Column expressions: actions, days, buckets, ratios, statistics and seeded draws."""
