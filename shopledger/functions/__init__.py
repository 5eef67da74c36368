"""Column-level functions: money arithmetic, cleansing rules and field parsers."""
