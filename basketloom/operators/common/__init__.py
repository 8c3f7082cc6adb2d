"""Domain-independent building blocks: skew-aware joins, ranking and graph algorithms."""
