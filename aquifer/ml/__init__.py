"""Training, tuning, evaluating and storing water-level classifiers with MLlib."""
