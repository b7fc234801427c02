"""Warehouse loads, reports and named jobs built from the operators."""
