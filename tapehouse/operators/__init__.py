"""Generic DataFrame and table operators designed to handle heavily skewed keys."""
