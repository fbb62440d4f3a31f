"""Imputation strategies that improve on a single global median."""
