"""Column expressions: clocks, features and message codecs."""
