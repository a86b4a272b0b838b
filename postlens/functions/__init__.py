"""Column expressions: text cleaning and tokens, date parsing, post-level tags, score math."""
