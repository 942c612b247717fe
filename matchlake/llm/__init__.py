"""Operators that turn crawled text into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- A document is never split for processing, so task memory scales with the longest document, not the document count.
- Reports have one row per input row, including duplicate rows and duplicate or null ids. Where the smaller id takes
  precedence, null ids sort last.
- Reports drop extra columns and filters pass them through, regardless of their names.
- Empty input produces an empty result with the usual schema.

``conversations`` takes a DataFrame of turns instead, and ``spellings`` reports on words rather than on documents.
"""
