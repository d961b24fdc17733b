-- The payment types.
SELECT *, payment_id = 1 AS generates_tip, payment_id IN (1, 3, 4) AS is_digital
FROM (
    SELECT unnest([-1, 1, 2, 3, 4, 5]) AS payment_id,
        unnest(['UNK', 'CRD', 'CSH', 'NOC', 'DIS', 'OTH']) AS payment_code,
        unnest(['Desconocido', 'Tarjeta de credito', 'Efectivo', 'Sin cargo', 'Disputa', 'Otro'])
            AS payment_description
)
