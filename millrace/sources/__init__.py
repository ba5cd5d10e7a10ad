"""Readers for files, databases, paginated APIs and versioned tables."""
