"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. Operators take documents as a DataFrame with a long
``doc_id`` and a string ``text``. Unless documented otherwise, null text is treated as empty, duplicate rows
produce duplicate results, empty input produces empty output, and extra columns are ignored regardless of name.
"""
