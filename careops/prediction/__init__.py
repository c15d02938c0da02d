"""Predictive models. Each trains only on data before a cutoff and returns predictions with the actuals after it."""
