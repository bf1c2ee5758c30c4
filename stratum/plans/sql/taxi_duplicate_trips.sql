-- Trip ids delivered more than once, with copies and distinct rows.
SELECT trip_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
                            pickup_zone, dropoff_zone, rate_code, store_and_fwd_flag, payment_type, fare_amount,
                            extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount))
            AS BIGINT) AS distinct_rows
FROM taxi_trips
GROUP BY trip_id
HAVING count(*) > 1
