"""Batch jobs. Each reads its input, writes to a warehouse and publishes its output atomically."""
