"""Operators that turn a corpus of raw documents into training data for language models.

Each operator takes a DataFrame with a string column ``text`` and, where order or labels matter, an integer
column ``doc_id``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Each input row yields one output row, including duplicates and rows with no id. Empty input yields empty output.
- Other columns pass through unchanged, except that an output column overwrites an input column of the same name.
- Results are deterministic regardless of input partitioning or task retries.

The rest of tracelake does not depend on this package.
"""
