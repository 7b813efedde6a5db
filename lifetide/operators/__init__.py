"""DataFrame operators: cleaning, ordering, customer summaries, fitting and reports."""
