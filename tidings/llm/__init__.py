"""Preparing text corpora for training language models: filtering, de-duplication,
decontamination, mixing, formatting, extraction, search and packing of token ids.

Nothing else in the library imports this package."""
