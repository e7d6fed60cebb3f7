"""Text models: data preparation, training, evaluation and inference."""
