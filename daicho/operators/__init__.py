"""DataFrame-to-DataFrame transformations.

Operators never modify stored tables. Those that reuse an intermediate result eagerly materialize it to scratch space.
"""
