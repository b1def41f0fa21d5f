"""Text corpus preparation for language model training.

The operators filter, deduplicate, score, mix, shard and pack tables of documents and embeddings.
Nothing else in the library depends on them. They share these conventions:

- A word is a run of bytes other than ASCII whitespace, unless an operator specifies otherwise.
- Texts are never truncated. Invalid UTF-8 is decoded as the replacement character.
- An empty input produces an empty result with the usual schema.
- Functions that add columns preserve all rows, including duplicates, and overwrite any existing
  column with the same name as an output. Other columns pass through regardless of their names.
- Randomness comes from seeded hashes of row values, so reruns and task retries are deterministic.
- Reused intermediate results are checkpointed to ``spark.checkpoint.dir``.
- ``spark.sql.execution.arrow.maxBytesPerBatch`` is set to 6 MB unless the session already sets it.
"""
