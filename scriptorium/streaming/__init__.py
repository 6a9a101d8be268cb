"""Structured Streaming versions of the stateful jobs.  Each gives the same
final answer as its batch twin however the input is cut into micro-batches,
and resumes from its checkpoint after a stop."""
