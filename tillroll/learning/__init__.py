"""Models trained on manually entered records and hosted model replies. Results are reproducible across runs."""
