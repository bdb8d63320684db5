"""DataFrame operators: cleaning, customer models, revenue, win-back, statistics."""
