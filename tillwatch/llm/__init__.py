"""Text corpus preparation for training: extraction, filtering, deduplication, sharding and packing.

Nothing else in the library imports this package.
"""
