"""Operators that prepare text corpora for training language models.

Every module holds one operator over DataFrames and the whole job that applies
it to the ``documents``, ``pages`` or ``conversations`` table of a folder:

* ``html_text`` - main text of web pages
* ``quality_rules`` - text statistics and cross-document line frequency
* ``line_dedup`` - lines within a few edits of an earlier line
* ``span_dedup`` - repeated runs of sentences
* ``exact_dedup`` - equal texts, compared by chunk recipes
* ``near_dedup`` - documents sharing most of their word shingles
* ``source_mix`` - repeating documents until sources reach target weights
* ``packing`` - packing token sequences into fixed-length rows
* ``token_store`` - compressed token-id files with a chunk index
* ``quote_threads`` - conversations rebuilt from quoted replies
* ``merkle_manifest`` - a hash tree over a dataset with a proof for every row
* ``near_vectors`` - approximate nearest neighbours among embeddings
* ``hard_negatives`` - rows of other labels that score almost as high as an anchor's own
"""
