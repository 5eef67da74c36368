"""Jobs: the current-state warehouse, the star schema, the marts and the audits."""
