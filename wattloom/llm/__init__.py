"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text``, plus ``source`` or ``lang`` where required.
No other columns are read, so extra columns may have any name. Reports return one row per input row, even for null
or duplicate IDs; filters preserve the input schema. Empty input produces an empty result.
"""
