"""Data sources and sinks: input tables, manifest files, warehouse tables and saved models."""
