-- uses: parsed_items
SELECT order_id, order_item_id, product_id, price FROM parsed_items WHERE price > 0
