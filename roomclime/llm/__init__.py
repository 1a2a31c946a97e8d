"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Every operator takes a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless
documented otherwise:

- It returns one row per input row, so empty input yields empty output.
- Extra columns pass through, including nulls. Output columns overwrite those with the same name.
- Null text is treated as empty. Texts are always processed in full, regardless of length.
- Duplicate rows and rows sharing a ``doc_id`` are treated as separate documents. Where order
  matters, null ids sort first, and ties are broken by a hash of the text.
"""
