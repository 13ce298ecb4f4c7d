"""Shared test helpers. All rows, names and addresses in the tests are synthetic."""
