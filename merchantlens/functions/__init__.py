"""Scalar column expressions shared by the reports."""
