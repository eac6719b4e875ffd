"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and sharding.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator documents
otherwise, edge cases are handled as follows:

* Null text is treated as an empty string. Text is never truncated.
* Row-level operators (licences, quality scores, fingerprints) return one row per input row, regardless of
  its id. Operators that compare documents skip rows with a null id, since those cannot be referenced, and
  deduplicate rows that share an id (see ``corpus.deduplicate_by_doc_id``).
* An empty corpus produces an empty result with the usual schema.
* Extra columns may have any names and values. Reports ignore them and filters pass them through unchanged.

Whitespace means the space character and the ASCII control characters from tab to carriage return. Words are
whitespace-delimited.
"""
