"""Schedule transformations, from decoded files to the gold tables. None of them writes a table."""
