"""Operators for preparing large text corpora: filtering, near-duplicate joins, mixing, token files, search."""
