-- uses: typed_zone_records
SELECT unnest(raw), reason FROM typed_zone_records WHERE reason IS NOT NULL AND NOT is_late
