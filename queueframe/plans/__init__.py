"""DataFrame transformations that preserve parallelism when keys are skewed."""
