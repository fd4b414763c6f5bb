"""DataFrame-to-DataFrame transformations, independent of table storage.

Most are lazy and only build a query plan. Those that iterate or reuse an intermediate result
evaluate it eagerly; see ``footfall.sources.scratch.materialize``.
"""
