"""Reports over the stored facts: sales, customers, baskets and sketch-based estimates."""
