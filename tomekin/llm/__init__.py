"""Text corpus preprocessing for language model training.

* ``warc``, ``url_filter``: archiving of crawled pages and URL filtering;
* ``quality``, ``simhash``, ``suffix_dedup``, ``decontamination``: removal of low-quality text, near-duplicates,
  repeated passages and benchmark contamination;
* ``bpe``, ``token_counts``, ``token_files``, ``sharding``: tokenization, token counting, storage and document sharding;
* ``language_id``, ``divergence``, ``clustering``: corpus profiling by language, source and embedding;
* ``queries``: each of the above applied to a directory of tables.

Documents are represented as a DataFrame with ``doc_id`` and ``text`` columns. An operator that adds columns preserves
all input columns regardless of name, except that an output column replaces an input column of the same name. Nothing
else in the library depends on this package.
"""
