"""Batch scoring with a saved count model: prediction intervals, risk tiers, rankings, histories and search."""
