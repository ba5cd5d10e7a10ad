"""Change data capture on the versioned portfolio table: reads, reports and downstream consumers."""
