"""Text corpus preprocessing for language model training.

The document operators take a DataFrame with the columns ``doc_id`` and ``text`` and share these
rules:

- A *document* is identified by its id and text. Rows that match on both are the same document, so
  they get the same result and are not treated as duplicates of each other. Rows that share only
  an id are different documents.
- When an operator keeps the earliest of several documents, it orders by id, nulls last. Ties are
  broken by a hash of the text.
- A null text has no words. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. A result column overwrites an input column of the same name.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor reruns only
its own tasks. Hot keys are first reduced by partial aggregation and then joined against such a
table, a form of join that adaptive query execution can split on skew. Keep ``spark.sql.adaptive``
enabled.
"""
