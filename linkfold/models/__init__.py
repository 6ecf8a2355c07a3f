"""Models that learn from connected components or classify the candidate links that form them."""
