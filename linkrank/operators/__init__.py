"""DataFrame operators: record classification, link graph and ranking."""
