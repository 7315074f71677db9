"""Reconcile a seller's sales documents with a marketplace's orders and payouts, on Spark."""

__version__ = "0.1.0"
