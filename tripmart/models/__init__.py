"""Statistical models trained on warehouse data and evaluated on holdout trips."""
