"""Catalog analytics: standard reports, insights and link graph analysis."""
