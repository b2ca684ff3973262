"""DataFrame-to-DataFrame transforms; each chains with ``DataFrame.transform``."""
