"""Preparing text for training language models: filters, de-duplication, scoring and packing.

Operators take DataFrames with a ``doc_id`` and a ``text`` column; ``ontime.llm.jobs`` holds
the jobs over a folder of tables.  A word is a run of characters other than the six ASCII
blanks, and a NULL text counts as empty, unless an operator says otherwise.
"""
