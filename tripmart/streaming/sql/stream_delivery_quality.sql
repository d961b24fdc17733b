-- The records of each delivery and how many of them are at fault.
-- uses: typed_zone_records
SELECT received_at, count(*) AS records, count(reason) AS rejected,
    count(*) FILTER (reason ISNULL AND (pulocationid ISNULL OR dolocationid ISNULL))
        AS missing_zone,
    count(*) FILTER (
        reason ISNULL AND (ifnull(vendorid, -1) NOT IN (-1, 1, 2, 3, 4)
            OR ifnull(payment_type, -1) NOT IN (-1, 1, 2, 3, 4, 5))
    ) AS unlisted_code,
    rejected + missing_zone > records / 10 AS alert
FROM typed_zone_records
WHERE NOT is_late
GROUP BY received_at
