"""Operators that turn a corpus of documents into training data for language models.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text``; some also require ``source``.
Unless documented otherwise, they all follow these conventions:

- Null text is treated as empty, and texts of any length are processed without truncation.
- A word is a sequence of characters other than ASCII whitespace.
- Every input row is processed, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored. When an operator adds columns to its input, each added column
  overwrites any existing column with the same name.

Nothing else in hopscope depends on this package.
"""
