"""Domain-agnostic operators that remain exact and parallel under key skew."""
