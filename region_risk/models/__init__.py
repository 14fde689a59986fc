"""Train, save, score, validate and explain MLlib severity classifiers."""
