"""Batch jobs that read, transform and publish data. Each is safe to rerun after an interruption at any point."""
