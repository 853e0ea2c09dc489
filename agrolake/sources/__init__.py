"""Readers for the raw inputs and the stored lake layers."""
