"""Fitting, selecting and applying purchase models."""
