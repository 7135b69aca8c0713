"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as empty, and long text is never truncated.
- IDs may be null or duplicated. Each input row gets its own result, and empty input produces empty output.
- Other columns may have any name. Operators that add columns overwrite existing columns of the same name, and
  operators that return a report ignore the extra columns.
"""
