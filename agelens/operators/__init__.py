"""DataFrame transformations. Operators do not read input sources directly and write only to scratch storage."""
