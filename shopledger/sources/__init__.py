"""Landing feeds: reading, parsing, lineage, rejects and file accounting."""
