"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Each operator has its own module:

=====================  ===========================================================
``html_text``          main-content extraction using composite text density
``quality``            quality scoring with a byte-level convolutional network
``exact_dedup``        exact deduplication, prefiltered by binary fuse filters
``jaccard_join``       near-duplicate text detection using T-occurrence search
``passage_dedup``      paragraph and passage deduplication using MinHash LSH
``embedding_dedup``    embedding deduplication using random-hyperplane LSH
``mixing``             source mixing to target weights using pivotal rounding
``token_counts``       token counting using byte-pair encoding (BPE)
``packing``            sequence packing using certified best fit
``token_files``        token id storage as Parquet lists
=====================  ===========================================================

``queries`` applies each operator to a dataset. Ids may be null or duplicated, so every row is
treated as a separate document.
"""
