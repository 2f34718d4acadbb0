"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Invalid UTF-8 bytes are
replaced with U+FFFD. Nothing else in the library depends on this package.
"""
