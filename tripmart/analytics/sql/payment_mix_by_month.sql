-- uses: wide_facts
SELECT year, month, count(*) AS trips,
    count(*) FILTER (payment_id = 1) AS card, count(*) FILTER (payment_id = 2) AS cash,
    count(*) FILTER (payment_id = 3) AS no_charge, count(*) FILTER (payment_id = 4) AS dispute,
    count(*) FILTER (payment_id = 5) AS other_payment,
    count(*) FILTER (payment_id = -1) AS unknown_payment,
    count(*) FILTER (payment_id NOT IN (-1, 1, 2, 3, 4, 5)) AS unlisted_payment,
    count(*) FILTER (is_digital) / count(*) AS digital_share
FROM wide_facts
GROUP BY ALL
