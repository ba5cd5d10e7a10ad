"""Bulk loads into a key-value store whose items are keyed by ``pk`` and ``sk``."""
