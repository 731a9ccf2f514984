"""Multi-step jobs that operate on the tables of a single warehouse."""
