"""The sales model built from the generic operators: Silver, the Gold star,
business questions, data-quality checks and the load pipeline."""
