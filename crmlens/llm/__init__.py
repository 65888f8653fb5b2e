"""Preparation of text corpora for language-model training.

Operators over tables of documents and vectors: tokenised shards, sequence
packing, token counts, toxicity, language, private data, licences, benchmark
leaks, near duplicates and nearest neighbours.
"""
