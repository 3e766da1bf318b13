SELECT * FROM fact_orders ANTI JOIN dim_products USING (product_id)
