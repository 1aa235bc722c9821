"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take documents with ``doc_id`` and ``text`` columns, or pages with ``url`` and ``html``.
Operators that add columns preserve all input rows and columns, except that an existing column with
the same name is overwritten. Nothing else in the library depends on this package.
"""
