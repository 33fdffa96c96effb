SELECT term, customer_id, customer_name
FROM (SELECT *, unnest(['7000000019', '100%', 'đravên', 'ẩ', 'zv', 'h_1', '& partners', 'ON BEHALF OF',
                        'no such name']) AS term
      FROM customers)
WHERE term = customer_id::VARCHAR OR contains(lower(customer_name), lower(term))
