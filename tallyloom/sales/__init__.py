"""Reports on revenue, orders, billing and buyers."""
