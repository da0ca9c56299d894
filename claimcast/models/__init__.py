"""Fitting, tuning, saving and applying linear and tree models."""
