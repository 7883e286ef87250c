"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with `doc_id` and `text` columns. Unless an operator documents otherwise:

- It returns one row per input row, including duplicate rows and null IDs. Empty input produces empty output.
- Other columns are passed through. An input column with the same name as an output column is overwritten.
- Texts are processed in full, without truncation.
"""
