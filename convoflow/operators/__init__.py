"""DataFrame -> DataFrame transforms; they compose with ``df.transform``."""
