"""DataFrame-in, DataFrame-out building blocks: aggregates, joins, windows,
rate scenarios, regressions, model scoring and the cohort roll-forward."""
