-- The meter vendors.
SELECT unnest([-1, 1, 2, 3, 4]) AS vendor_id,
    unnest(['Desconocido', 'Creative Mobile Technologies', 'VeriFone Inc.',
            'Otro proveedor A', 'Otro proveedor B']) AS vendor_name
