"""DataFrame-to-DataFrame operators over (area, year) panels."""
