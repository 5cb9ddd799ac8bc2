"""Text corpus preparation for language model training: filtering, deduplication, archives and tokenization.

Operators take documents with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, an
operator preserves all rows and columns, and its output columns overwrite any input columns with the same names.
"""
