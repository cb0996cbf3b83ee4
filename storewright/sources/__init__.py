"""Readers: landed extracts, review responses, load control, JDBC and REST sources."""
