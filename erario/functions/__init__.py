"""Column-level helpers: null tokens, text decoding, join keys."""
