"""Text corpus preparation for language-model training.

==================  ===========================================================================
html_extraction     main-text extraction, using the container paths common to a host's pages
quality_rules       repetition rules, and a hashed n-gram likelihood ratio against trusted text
quality_classifier  a trained classifier with predictions smoothed by host and path
exact_dedup         exact deduplication against a persistent digest index
near_dedup          near-duplicate detection with an LSH forest, verified on full shingle sets
licenses            detection of licence texts and notices, with coverage and spans
secret_scan         credential scanning with a trigram index
mixing              training order based on time-varying source weights
chat                conversations rendered as training text with a loss mask
bpe                 byte-level BPE encoding and decoding
==================  ===========================================================================

``queries`` binds each operator to a directory of tables. Nothing else in the library depends on this package.
"""
