"""DataFrame -> DataFrame operators: ordering, windows, joins, top-N, routing."""
