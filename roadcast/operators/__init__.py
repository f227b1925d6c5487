"""DataFrame operators: filters, grouped aggregates, joins to the station list,
de-duplication, skew-safe sequence operators and statistics."""
