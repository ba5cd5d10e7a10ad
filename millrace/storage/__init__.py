"""Storage for tables, job checkpoints and intermediate results."""
