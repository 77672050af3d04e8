"""Preparation of text corpora for language-model training: filtering,
de-duplication, scanning, counting, mixing and packing of documents."""
