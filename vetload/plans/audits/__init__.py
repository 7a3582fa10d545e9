"""Data quality checks on the source tables and on the effects of the extract rules."""
