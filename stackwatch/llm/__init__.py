"""Text corpus preparation for language model training: scans, deduplication, mixing and token files.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text`` columns, and share these conventions:

* Null text is treated as an empty string, and an empty input produces an empty result.
* Reports return ``doc_id`` plus their own columns. Filters and text transformations return the input columns.
  Extra input columns never cause conflicts, regardless of their names.
* IDs may be null or duplicated. When an ordering is needed, documents are sorted by ID ascending with
  nulls last, using a hash of the text as the tiebreaker.
"""
