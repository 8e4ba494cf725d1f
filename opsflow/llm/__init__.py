"""Preparing text corpora for language-model training: filtering, de-duplicating, cleaning, mixing and packing."""
