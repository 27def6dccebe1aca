"""Multi-step plans: metrics, feature tables, preprocessing, splits, models and scoring runs."""
