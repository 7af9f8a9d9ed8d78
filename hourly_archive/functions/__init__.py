"""Column expressions: calendar arithmetic, page text, urls, dates and orderings."""
