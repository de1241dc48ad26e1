-- What is wrong with each unsound rental.
WITH checked AS (
    SELECT rental_id,
           (SELECT count(*) FROM payments WHERE rental_id = r.rental_id) AS payment_count,
           (SELECT coalesce(sum(amount), 0) FROM payments WHERE rental_id = r.rental_id)
               AS paid_amount,
           NOT EXISTS (FROM payments WHERE rental_id = r.rental_id) AS unpaid,
           EXISTS (FROM payments WHERE rental_id = r.rental_id AND customer_id <> r.customer_id)
               AS other_payer,
           rental_id IN (
               SELECT rental_id FROM payments
               GROUP BY rental_id, amount, payment_date
               HAVING count(*) > 1) AS double_charge,
           EXISTS (
               FROM rentals e
               WHERE e.inventory_id = r.inventory_id
                 AND (e.rental_date, e.rental_id) < (r.rental_date, r.rental_id)
                 AND (e.return_date IS NULL OR e.return_date > r.rental_date)) AS copy_still_out
    FROM rentals r
)
SELECT rental_id, finding, payment_count, paid_amount
FROM (
    UNPIVOT checked ON unpaid, other_payer, double_charge, copy_still_out
    INTO NAME finding VALUE applies
)
WHERE applies
