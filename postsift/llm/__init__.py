"""Prepare a corpus for training language models: filter, deduplicate, redact, encode and pack.

Operators take DataFrames of documents with a ``text`` column and usually a ``doc_id``. Unless its
docstring says otherwise, every operator follows these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD.
- Texts are processed in full, regardless of length.
- Duplicate rows are preserved and get identical results. Empty input produces empty output.
- Other columns pass through, including nulls. A result column replaces any column of the same name.
"""
