"""Column functions: tokenisers, line parsers, text rendering and noise."""
