"""Model fitting and scoring. Rows stay on the executors; only sums and parameters are collected."""
