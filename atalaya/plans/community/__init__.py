"""Analytics for a question-and-answer site."""
