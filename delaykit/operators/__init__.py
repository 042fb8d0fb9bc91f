"""DataFrame operators: features, sampling, metrics, neighbours, oversampling and audits."""
