"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. They share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` may be null or duplicated. Unless documented otherwise, each input row gets its
  own result, and identical rows get identical results.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. Output columns overwrite input columns of the same name.
"""
