"""Text preprocessing for language-model training: filter, deduplicate, tokenize, pack and shard.

Nothing else in the library depends on this package.
"""
