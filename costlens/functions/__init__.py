"""Reusable column expressions: text parsing and billing-domain rules."""
