SELECT s.*, 1 + if(delivery_date >= DATE '2025-01-01', 1, 0) + if(delivery_date >= DATE '2025-02-01', 1, 0) AS batch_no
FROM silver_payments s
JOIN current_payments USING (payment_id)
