"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, and empty input produces empty output.
- Rows with the same id and text are treated as one document and get identical results. Rows that share only
  the id are distinct documents, ordered by text hash. Null ids sort last.
- Other columns pass through, including nulls. A column with the same name as an output column is overwritten.
"""
