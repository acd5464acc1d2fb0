"""Column expressions: term grammar, term kinds and naming rules."""
