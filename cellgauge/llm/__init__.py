"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- every row is a document, even if its ``doc_id`` is null or duplicated;
- empty input produces an empty result with the usual output schema;
- other columns pass through, unless an output column of the same name overwrites them.
"""
