"""Preparation of text corpora for language-model training: formatting, filtering, copy removal, packing."""
