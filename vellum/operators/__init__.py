"""DataFrame-in, DataFrame-out operators: cleaning, profiling, sampling,
features, models, evaluation, joins, neighbours and graph metrics."""
