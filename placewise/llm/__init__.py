"""Text preparation for language model training: extraction, filtering, deduplication, tokenization, sharding, search.

Unless documented otherwise, operators take a DataFrame of documents with a `bigint` column `doc_id` and a string
column `text`. Texts are never truncated. Rows with the same id are assumed to be duplicates of one row.
Operators that preserve their input columns overwrite any that share a name with a column they add; all other
operators read only the columns they document. Empty input produces an empty result with the usual schema.
"""
