"""Column-level building blocks: text parsing, cleaning rules and money."""
