"""Batch loads: staging, dimensions, facts and their history."""
