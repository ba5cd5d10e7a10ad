"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Every operator treats null text as
empty and is unaffected by extra columns, regardless of their names. If an operator passes extra
columns through, its output columns overwrite any with the same name.
"""

from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)
