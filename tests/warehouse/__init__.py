"""Business rule tests with manually calculated expected results."""
