"""Table I/O: declared schemas, text extracts, the warehouse and versioned tables."""
