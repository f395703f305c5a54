"""Structured Streaming jobs.

Each `start_*` function takes a stream and a `Warehouse` and returns the running query. By default the query processes
all available data and stops; with `every="30 seconds"` it keeps running at that trigger interval. On restart, it
resumes from its checkpoint.
"""
