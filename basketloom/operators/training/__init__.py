"""Operators that convert conversations and images to model inputs, and decode model outputs to text."""
