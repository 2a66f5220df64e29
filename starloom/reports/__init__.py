"""Business reports."""
