"""Business jobs built from the operators."""
