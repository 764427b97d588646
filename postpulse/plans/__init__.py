"""Multi-step batch jobs composed of operators, models and stores."""
