"""DataFrame-to-DataFrame operators. Operators that learn from data have separate fit and apply steps."""
