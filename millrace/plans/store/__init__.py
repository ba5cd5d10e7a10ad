"""Serving data from a key-value store: bulk loads, restarts, documents and change feeds."""
