"""DataFrame operators: relational building blocks, checks, merges, features, models."""
