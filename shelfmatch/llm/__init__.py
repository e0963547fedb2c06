"""Operators that turn a crawled corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these
conventions:

- Null text is treated as empty, and an empty input produces an empty result.
- Very long texts are processed in full, with the same semantics as any other text. A task holds a
  few megabytes of text in memory at a time, or a single document if that is larger.
- Where order matters, documents are sorted by ascending id, with nulls last.
- Rows with the same id and text count as one document. Different texts with the same id are
  separate documents, in an arbitrary but deterministic order.
- Other columns never affect the result. Operators that pass them through overwrite any that have
  the same name as an output column.
"""
