"""Model training on Spark, cross-validation folds and evaluation metrics."""
