"""Model preprocessing, distributed training, comparison, explainability and persistence."""
