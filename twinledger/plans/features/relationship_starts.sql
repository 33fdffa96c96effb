-- uses: register
SELECT customer_id, started AS relationship_start_date FROM register WHERE started IS NOT NULL
