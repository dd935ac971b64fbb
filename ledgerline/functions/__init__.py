"""Column expressions: wire-value decoding and normalisation of typed-in text."""
