"""DataFrame operators: cleaning, analysis, splits and evaluation metrics."""
