"""Fitted models: estimates, risk scores, segments and indices."""
