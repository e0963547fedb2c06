"""Rating models, feature extraction and model validation."""
