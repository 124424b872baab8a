"""Models that impute missing catalog values, each evaluated on a holdout set."""
