"""Cost analytics on additive amounts: variances, benchmarks, purchasing and price levels."""
