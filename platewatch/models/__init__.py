"""Predictive models for inspection planning."""
