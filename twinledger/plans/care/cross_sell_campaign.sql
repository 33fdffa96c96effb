-- uses: dated_segments, product_holdings, cross_sell_matrix
SELECT s.customer_id, manager_id, final_segmentation_priority,
       offer.col_product AS offer_product, named.product_name AS offer_name,
       cell.row_product AS basis_product, basis.product_name AS basis_name, coalesce(cell.overlap, 0) AS overlap
FROM dated_segments s
JOIN cross_sell_matrix offer ON offer.row_product = offer.col_product
JOIN products named ON named.product_code = offer.col_product
LEFT JOIN product_holdings held ON held.customer_id = s.customer_id
LEFT JOIN cross_sell_matrix cell
       ON cell.row_product = held.product_code AND cell.col_product = offer.col_product AND cell.both_holders > 0
LEFT JOIN products basis ON basis.product_code = cell.row_product
WHERE final_segmentation_priority IN (4, 5, 7, 9, 10, 11, 18)
  AND NOT EXISTS (FROM product_holdings h WHERE h.customer_id = s.customer_id AND h.product_code = offer.col_product)
  AND (final_segmentation_priority > 5 OR NOT EXISTS (FROM loan_accounts a WHERE a.product_code = offer.col_product))
QUALIFY row_number() OVER (
    PARTITION BY s.customer_id
    ORDER BY cell.overlap DESC NULLS LAST, offer.row_holders DESC, offer.col_product, cell.row_product) = 1
