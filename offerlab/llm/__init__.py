"""Preparation of text corpora for language-model training: cleaning, filtering, de-duplication and mixing."""
