"""Readers for deliveries and input tables, and storage for warehouse tables."""
