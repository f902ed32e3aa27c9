"""DataFrame-in, DataFrame-out operators, composable with ``DataFrame.transform``."""
