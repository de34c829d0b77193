"""Demand models. Each is fitted on its full training set in distributed jobs; only the fitted model is small."""
