"""Profiles, constraint checks and audits of the extracts."""
