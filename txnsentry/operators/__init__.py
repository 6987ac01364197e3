"""Row operators: the isolation forest, stored models and routing to the two tables."""
