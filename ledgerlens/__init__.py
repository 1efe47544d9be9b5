"""Panel analytics on Spark: clean annual filings, derive ratio features and
next-period labels, profile and diagnose missing data, and train, tune and
evaluate classifiers with walk-forward validation."""

__version__ = "0.1.0"
