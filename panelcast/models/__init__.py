"""Feature encoding, model fitting and scoring with MLlib, and dataset splitting strategies."""
