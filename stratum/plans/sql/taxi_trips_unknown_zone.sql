-- Raw trips whose pickup zone is null or absent from the zone lookup.
SELECT trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_zone, dropoff_zone, rate_code, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
FROM taxi_trips t
WHERE t.pickup_zone IS NULL OR NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.zone_id = t.pickup_zone)
