"""Corpus preprocessing for LLM training: filtering, deduplication, tokenisation and packing.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and input text is never truncated.
- Each input row produces one output row, and empty input produces empty output.
- Rows with the same id are duplicates of one document and all receive that document's result.
- Rows with a null id are never compared with other rows, so deduplication does not affect them.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""
