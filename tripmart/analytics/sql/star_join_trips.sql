-- uses: wide_facts
SELECT fact_id, datetime_id, vendor_id, payment_id, date_only, hour, day_name, is_weekend,
    is_rush_hour, time_of_day, vendor_name, payment_code, generates_tip, is_digital, tip_amount,
    total_amount
FROM wide_facts
