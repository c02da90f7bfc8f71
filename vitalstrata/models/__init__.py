"""Class-weighted logistic risk models: training, storage, scoring, evaluation and explanation."""
