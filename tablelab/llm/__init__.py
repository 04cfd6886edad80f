"""Operators for preparing text corpora: near copies, filters, archives, scores and tokens."""
