"""Text corpus preprocessing for language model training.

The operators take documents (rows with `doc_id` and `text` columns) and follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Other columns pass through unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.

Nothing else in Tillstar depends on this package.
"""
