"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns the same
rows with result columns appended. All operators handle edge cases the same way:

* Null text is treated as empty, and a null ``doc_id`` sorts last.
* Texts are processed in full. Task memory scales with the longest text, never with the table size.
* Duplicate rows are preserved and get identical results. Rows that share only an id are distinct documents.
* Empty input produces empty output with the usual schema.
* Other columns pass through, whatever their names. A column with the same name as a result column is overwritten.
"""
