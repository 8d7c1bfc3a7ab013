"""Inventory reports: shortages, balances, history, traceability and movement statistics."""
