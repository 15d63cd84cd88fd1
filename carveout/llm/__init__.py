"""Operators that turn raw documents into training data for language models.

==================  ==========================================================================
``extraction``      Web page main-text extraction using suffix arrays over each host's pages
``language``        Language identification using a byte-level convolutional network
``quality``         Quality scoring (fraction of good lines) using a linear-chain CRF
``toxicity``        Toxicity classification using a pair of Kneser-Ney language models
``simhash``         Near-duplicate clustering using fingerprints and pigeonring filtering
``substrings``      Substring deduplication using difference-cover anchors
``decontamination`` Benchmark contamination detection using size-partitioned MinHash
``neighbours``      Nearest-neighbour search using balanced posting lists and a centroid graph
``packing``         Fixed-length sequence packing using dominance reduction and best fit
``sharding``        Size-balanced sharding using a minimax contiguous partition
==================  ==========================================================================

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Every operator
handles texts of any length without truncation and returns no rows for empty input. Its docstring
describes how it handles nulls, ties, duplicate rows and extra columns. An operator may read its
input several times, so pass a materialized table or a deterministic plan. Nothing else in the
library depends on this package.
"""
