"""The warehouse model: staging rules, dimensions, facts and the data mart that combines them."""
