-- The payment texts of the GPS layout with their mapped and their evident meaning.
SELECT ifnull(upper(trim(payment_type, ' ')), '') AS payment_text, count(*) AS records,
    count(DISTINCT payment_type) AS spellings,
    ifnull(MAP {'CREDIT': 1, 'CREDIT CARD': 1, 'CASH': 2, 'NO CHARGE': 3, 'DISPUTE': 4}
        [payment_text], 5) AS mapped_id,
    MAP {'CRD': 1, '1': 1, 'CSH': 2, '2': 2, 'NOC': 3, '3': 3, 'DIS': 4, '4': 4}[payment_text]
        AS missed_id,
    min(file_month) AS first_month, max(file_month) AS last_month
FROM gps_trips
GROUP BY payment_text
