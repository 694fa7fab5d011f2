"""Build the clean layer from raw feeds: normalise, deduplicate, flag faults and convert prices to USD."""
