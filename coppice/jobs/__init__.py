"""Batch jobs. Each writes to one catalog schema, shares data only through saved tables, and is safe to rerun."""
