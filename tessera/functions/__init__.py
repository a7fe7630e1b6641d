"""Column expressions and the two Arrow-batched decoders."""
