"""Readers and writers for a migration's input and output files and tables."""
