"""Reusable DataFrame operators for jobs, streams and reports."""
