"""Table-level operators: keys, lookups, aggregation and ordering."""
