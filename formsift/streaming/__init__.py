"""Incremental processing of the form feed: streaming queries and the tables they maintain."""
