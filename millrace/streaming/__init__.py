"""Streaming loads whose results are independent of micro-batch boundaries and arrival order."""
