"""Reusable DataFrame operators for the migration jobs."""
