"""Text corpus preprocessing for language model training.

``warc``             web archives: writing, reading, segment reassembly
``language``         language identification
``quality``          basic text statistics and a likelihood ratio against trusted text
``boilerplate``      removal of lines repeated across many sites
``near_duplicates``  near-duplicate clustering
``decontamination``  benchmark contamination detection
``secret_scan``      credential scanning
``token_counts``     token counts without encoding
``bpe``              BPE encoding and decoding
``token_shards``     seekable files of token ids
``queries``          predefined queries that run these operators on a directory of tables

Operators take documents with the columns ``doc_id`` and ``text``. Operators that add columns
overwrite existing columns of the same name and preserve all others. Nothing else in the library
depends on this package.
"""
