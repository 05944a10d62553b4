"""Operators for preparing language-model training data: duplicate removal,
scoring, formatting, mixing, sharding and packing of large text collections."""
