"""Statistical models of ratings, replies, weekly opening hours and review topics."""

# Spark ML always applies ``maxIter``. Use the maximum so only the convergence tolerance ends a fit.
MAX_ITERATIONS = 2**31 - 1
