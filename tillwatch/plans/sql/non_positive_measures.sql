-- Rows breaking positivity checks, with the failing check names in declared order.
SELECT transaction_id, quantity, unit_price, total_amount, failed FROM (
    SELECT transaction_id, quantity, unit_price, total_amount,
        list_filter([CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
                     CASE WHEN unit_price <= 0 THEN 'unit_price_positive' END,
                     CASE WHEN total_amount <= 0 THEN 'total_amount_positive' END,
                     CASE WHEN total_amount < 0 THEN 'total_amount_non_negative' END], lambda x: x IS NOT NULL) AS failed
    FROM pos_transactions
) WHERE len(failed) > 0
