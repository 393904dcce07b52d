"""Column expressions: JSON decoding and typing (``json``) and event encoding (``encode``)."""
