-- Raw trips, every column unchanged. Run timestamps (ingested_at, checked_at) are left out.
SELECT trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_zone, dropoff_zone, rate_code, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM taxi_trips
