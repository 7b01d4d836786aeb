"""DataFrame-to-DataFrame transformations. None of them modifies a stored table.

Most are lazy. Those that iterate or reuse an intermediate result eagerly materialize it to scratch space.
"""
