-- The payments of each month.
SELECT strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS payment_month,
       count(*) AS payment_count, sum(amount) AS total_amount,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM payments
GROUP BY ALL
