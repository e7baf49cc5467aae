"""Text corpus preprocessing for language model training.

All operators take documents with `doc_id` and `text` columns and follow these conventions:

- Rows with a null ID are ignored, since they cannot be identified in the output.
- Rows are deduplicated by ID, keeping the row whose text sorts last.
  Identical texts with different IDs are separate documents.
- Null text is treated like empty text: it has no words. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect the result, regardless of their names. Operators that return
  documents pass these columns through unchanged.
"""
