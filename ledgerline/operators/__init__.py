"""DataFrame operators: change records to row images, merges, and skew-safe sequence operators."""
