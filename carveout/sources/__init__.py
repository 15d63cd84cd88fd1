"""Snapshot readers and tenant database writers."""
