"""Text preprocessing for language model training: filtering, deduplication, archives and packing.

Operators take *documents*: a DataFrame with a bigint ``doc_id`` and a ``text`` column. They share this contract:

- Every input row gets its own result, even if its ``doc_id`` is null or duplicated.
- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated, regardless of length.
- Extra columns are ignored, regardless of name. Functions that return documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
