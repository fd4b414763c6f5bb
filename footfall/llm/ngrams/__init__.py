"""A corpus-wide trigram language model stored in sharded Elias-Fano tries.

``corpus`` encodes texts as word ids, ``model`` counts and scores them with Spark, and ``trie`` and
``elias_fano`` implement storage and lookup for a single shard.
"""
