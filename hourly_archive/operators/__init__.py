"""DataFrame-to-DataFrame operators: parsing, coverage, tiers, merging, ranges."""
