"""Quality gates, model promotion and monitoring on the training run log, across any number of experiments."""
