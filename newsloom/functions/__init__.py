"""Column functions: text, dates, ids, and the Arrow-batched parsers for XML and HTML."""
