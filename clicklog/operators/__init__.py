"""DataFrame -> DataFrame operators: cleaning, counts, history, encoding, evaluation, models."""
