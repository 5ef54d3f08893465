"""Preparing text corpora for language-model training.

One module per job: quality filtering, line and document de-duplication,
benchmark decontamination, packing into token sequences, chat formatting,
secret scans, language-model scoring, byte-level BPE, exact vector search,
hard negatives, clustering and archive fixity.
"""
