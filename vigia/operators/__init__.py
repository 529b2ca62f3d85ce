"""DataFrame operators: cleaning, aggregates, series, covariates, models and the decision layer."""
