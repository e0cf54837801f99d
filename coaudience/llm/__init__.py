"""Text corpus preprocessing for language model training.

Operators read only their documented input columns, usually ``doc_id`` and ``text``, and ignore all
others regardless of name. There are two kinds:

- *Reports* have their own output schema and return one row per input row.
- *Rewrites* return exactly the input columns, so they can be chained.

IDs may be null or duplicated. Empty input produces empty output. Each text is processed whole, so
task memory scales with the longest text rather than with the size of the corpus.
"""
