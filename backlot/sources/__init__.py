"""Table I/O: reading tables, publishing snapshots and checkpointing intermediate results."""
