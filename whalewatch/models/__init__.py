"""Model datasets, the gradient-boosted tree classifier, and model evaluation."""
