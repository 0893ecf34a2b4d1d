"""Batch jobs that modify a warehouse. Each publishes its tables atomically and is safe to rerun."""
