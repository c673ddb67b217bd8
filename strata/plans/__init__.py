"""Source definitions built on the generic operators."""
