"""Text corpus preparation for language model training: filtering, scoring, deduplication and mixing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and share these rules:

* All input rows and columns are preserved, including duplicate rows. An input column with the same name as an
  output column is overwritten.
* Null text is treated as having no words, like an empty string. Text is never truncated.
* Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result. Ties between
  documents are broken by ascending ``doc_id`` (nulls last), then by a hash of the text.
* Empty input returns an empty DataFrame with the usual output schema.
"""
