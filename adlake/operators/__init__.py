"""Building blocks: key checks, normalisation, spelling folds and top-k."""
