"""Prepare text corpora for training language models.

``quality``          drop low-quality lines, then documents with too much content removed
``line_dedup``       drop lines duplicated across many documents
``near_dedup``       cluster near-duplicate documents by word shingle similarity
``substring_dedup``  remove long duplicate byte sequences
``decontamination``  detect benchmark passages with a positional index
``secret_scan``      detect credentials
``pii``              replace personal data with surrogates
``chat``             pack conversations into token-budgeted training windows
``unigram``          SentencePiece encoding and decoding
``token_shards``     store token ids in seekable, compressed files
``queries``          each of the above as a function of ``(spark, data_dir)``

``documents`` defines the input contract for all operators. The rest of the library does not
depend on this package.
"""
