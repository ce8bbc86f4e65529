"""Preparation of text for language-model training: filtering, de-duplication,
scoring, tokenising and packing of a documents table."""
