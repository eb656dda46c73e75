"""Readers: landed tables, raw feed pages, wage CSV lines and spot quotes."""
