-- uses: order_sheet
SELECT * REPLACE (order_value::DOUBLE AS order_value) FROM order_sheet
