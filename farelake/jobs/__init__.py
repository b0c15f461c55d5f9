"""Batch jobs that write tables. Each takes its locations and the current time as arguments and is safe to rerun."""
