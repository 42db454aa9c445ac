"""Operators for building language-model training data: sharding, cleaning, de-duplication, scoring and packing."""
