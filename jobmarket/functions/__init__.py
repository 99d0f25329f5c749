"""Column expressions: casts, flags, labels, text folding and pay rules."""
