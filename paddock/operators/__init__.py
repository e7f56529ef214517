"""Generic DataFrame operators: keyed upsert, versioned table storage,
distributed ranking, sized broadcast, table maintenance and graph steps."""
