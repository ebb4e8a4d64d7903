"""Column expressions: the feed-line parser and the text forms of records."""
