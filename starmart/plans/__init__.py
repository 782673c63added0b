"""The arrivals mart: source and table declarations, builders, star lookups, reports and jobs."""
