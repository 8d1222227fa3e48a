"""Behavioural features of payments and the tables built from them."""
