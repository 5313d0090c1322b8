"""Column expressions for legacy value formats, delimited text and catalogue records."""
