"""Half-year case count models: preprocessing, feature selection, training, evaluation and drift detection."""
