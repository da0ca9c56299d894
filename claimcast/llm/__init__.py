"""Turn a text corpus into training data: filter, deduplicate, mix, tokenize and pack it.

A documents DataFrame has an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns of the same name and preserve all others. Null text is treated as an
empty string, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated on read.
"""
