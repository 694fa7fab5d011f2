-- Each valid sale with every listing of its product.
-- uses: valid_sales, dim_product
SELECT s.*, product_name, category_name, category_group FROM valid_sales s JOIN dim_product USING (product_id)
