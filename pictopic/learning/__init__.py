"""The topic classifier: features, training, scoring and evaluation."""
