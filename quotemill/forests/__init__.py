"""Random forests: training, the model registry, scoring and model selection."""
