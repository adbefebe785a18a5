"""Machine learning models trained on shop data, each with evaluation metrics."""
