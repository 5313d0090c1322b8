"""Intermediate table storage and publishing of job outputs."""
