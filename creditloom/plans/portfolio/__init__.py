"""Portfolio analytics: loan performance and borrower behavior over time."""
