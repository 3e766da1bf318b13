"""Text corpus preprocessing for language model training: filter, deduplicate, tokenize and pack.

Unless documented otherwise, operators take *documents*: rows with an integer ``doc_id`` and a
``text`` column. Null text is treated as empty, text is always processed in full, and empty input
produces empty output. Operators that add columns overwrite input columns of the same name; the
others read only the columns they specify.
"""
