"""Reference SQL, in DuckDB's dialect, for queries whose result SQL can state.

Each constant computes the same rows as the query of the same name, over
views named after the input tables (``trip_records``, ``zone_lookup``,
``code_labels``, ``trip_csv_lines``).  The tests run both and compare them.
The clean-trips prefix drops ``ehail_fee``, the one column these inputs
never fill.
"""

# Clean trips and keyed trips, shared by most statements below.
_CLEAN = """
WITH dedup AS (SELECT DISTINCT * FROM trip_records),
clean AS (
  SELECT CAST(VendorID AS INTEGER) AS VendorID,
         strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_time,
         strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_time,
         store_and_fwd_flag AS store_and_fwd,
         CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID,
         CAST(PULocationID AS INTEGER) AS PULocationID,
         CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(trunc(passenger_count) AS INTEGER) AS passengers,
         trip_distance AS distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount,
         CAST(trunc(payment_type) AS INTEGER) AS payment_type,
         CAST(trunc(trip_type) AS INTEGER) AS trip_type,
         congestion_surcharge
  FROM dedup
  WHERE VendorID IS NOT NULL AND NOT isnan(VendorID)
    AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    AND store_and_fwd_flag IS NOT NULL
    AND RatecodeID IS NOT NULL AND NOT isnan(RatecodeID)
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND extra IS NOT NULL AND NOT isnan(extra)
    AND mta_tax IS NOT NULL AND NOT isnan(mta_tax)
    AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
    AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
    AND improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND payment_type IS NOT NULL AND NOT isnan(payment_type)
    AND trip_type IS NOT NULL AND NOT isnan(trip_type)
    AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
),
keyed AS (
  SELECT CAST(row_number() OVER (ORDER BY pickup_time, VendorID, dropoff_time, store_and_fwd, RatecodeID,
           PULocationID, DOLocationID, passengers, distance, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, payment_type, trip_type,
           congestion_surcharge) - 1 AS BIGINT) AS TripID, *
  FROM clean
),
zones AS (
  SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone, latitude, longitude
  FROM zone_lookup
  WHERE LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL AND service_zone IS NOT NULL
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
),
trips_dim AS (
  SELECT DISTINCT k.TripID, k.pickup_time, k.dropoff_time, p.Zone AS pickup_location, d.Zone AS dropoff_location,
         k.distance, k.passengers, k.trip_type
  FROM keyed k JOIN zones p ON p.LocationID = k.PULocationID JOIN zones d ON d.LocationID = k.DOLocationID
)
"""

CLEAN_STAGE_TRIPS = _CLEAN + "SELECT * FROM clean"
CLEAN_STAGE_ZONES = _CLEAN + "SELECT * FROM zones"
LOCATIONS_TABLE = CLEAN_STAGE_ZONES
KEYED_TRIPS = _CLEAN + "SELECT * FROM keyed"
ADMIN_TABLE = _CLEAN + "SELECT TripID, VendorID, store_and_fwd, RatecodeID FROM keyed"
PAYMENTS_TABLE = _CLEAN + """SELECT TripID, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge FROM keyed"""
TRIPS_TABLE = _CLEAN + "SELECT * FROM trips_dim"

UNMATCHED_ZONE_TRIPS = _CLEAN + """
SELECT TripID, PULocationID, DOLocationID,
       CASE WHEN pu IS NULL AND do_ IS NULL THEN 'both' WHEN pu IS NULL THEN 'pickup' ELSE 'dropoff' END AS side
FROM (SELECT k.*, (SELECT max(LocationID) FROM zones z WHERE z.LocationID = k.PULocationID) AS pu,
                  (SELECT max(LocationID) FROM zones z WHERE z.LocationID = k.DOLocationID) AS do_ FROM keyed k)
WHERE pu IS NULL OR do_ IS NULL"""

LONG_TRIPS_ALL = _CLEAN + """
SELECT TripID, start.Zone AS pickup_location, finish.Zone AS dropoff_location, distance, total_amount
FROM keyed, zones AS start, zones AS finish
WHERE distance > 10 AND start.LocationID = PULocationID AND finish.LocationID = DOLocationID"""

LONG_TRIPS_SAMPLE = LONG_TRIPS_ALL + " ORDER BY TripID LIMIT 10"

REVENUE_BY_ZONE_MONTH = _CLEAN + """
SELECT k.PULocationID AS pickup_zone_id, z.Zone AS pickup_zone, strftime(pickup_time, '%Y-%m') AS month,
       count(*)::BIGINT AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM keyed k LEFT JOIN zones z ON z.LocationID = k.PULocationID GROUP BY ALL"""

REVENUE_BY_BOROUGH_DAY = _CLEAN + """
SELECT z.Borough AS borough, CAST(pickup_time AS DATE) AS pickup_date, count(*)::BIGINT AS trips,
       sum(total_amount) AS revenue, sum(total_amount) / count(*) AS avg_total
FROM keyed k LEFT JOIN zones z ON z.LocationID = k.PULocationID GROUP BY ALL"""

CUMULATIVE_REVENUE_BY_DAY = _CLEAN + """
SELECT pickup_date, trips, revenue, sum(revenue) OVER (ORDER BY pickup_date) AS cumulative_revenue
FROM (SELECT CAST(pickup_time AS DATE) AS pickup_date, count(*)::BIGINT AS trips, sum(total_amount) AS revenue
      FROM keyed GROUP BY 1)"""

PAYMENT_MIX_BY_MONTH = _CLEAN + """
SELECT month, payment_type, l.label, trips, trips / sum(trips) OVER (PARTITION BY month) AS share, revenue
FROM (SELECT strftime(pickup_time, '%Y-%m') AS month, payment_type, count(*)::BIGINT AS trips,
             sum(total_amount) AS revenue FROM keyed GROUP BY ALL) a
LEFT JOIN code_labels l ON l.code_set = 'payment_type' AND l.code = a.payment_type"""

TIP_RATE_BY_PICKUP_ZONE = _CLEAN + """
SELECT k.PULocationID AS pickup_zone_id, z.Zone AS pickup_zone, count(*)::BIGINT AS card_trips,
       count(*) FILTER (WHERE tip_amount > 0)::BIGINT AS tipped_trips, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM keyed k LEFT JOIN zones z ON z.LocationID = k.PULocationID
WHERE payment_type = 1 AND fare_amount > 0 GROUP BY ALL"""

AIRPORT_TRIP_SHARE_BY_MONTH = _CLEAN + """
SELECT strftime(pickup_time, '%Y-%m') AS month, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE RatecodeID IN (2, 3))::BIGINT AS airport_trips,
       count(*) FILTER (WHERE RatecodeID IN (2, 3)) / count(*) AS share,
       coalesce(sum(total_amount) FILTER (WHERE RatecodeID IN (2, 3)), 0.0) AS airport_revenue
FROM keyed GROUP BY 1"""

CONGESTION_REVENUE_BY_MONTH = _CLEAN + """
SELECT strftime(pickup_time, '%Y-%m') AS month, z.Borough AS dropoff_borough, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0)::BIGINT AS surcharged_trips,
       sum(congestion_surcharge) AS surcharge
FROM keyed k LEFT JOIN zones z ON z.LocationID = k.DOLocationID GROUP BY ALL"""

BOROUGH_FLOW_MATRIX = _CLEAN + """
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*)::BIGINT AS trips,
       sum(total_amount) AS revenue, avg(distance) AS avg_distance
FROM keyed k LEFT JOIN zones p ON p.LocationID = k.PULocationID LEFT JOIN zones d ON d.LocationID = k.DOLocationID
GROUP BY ALL"""

NIGHT_TRIP_SHARE_BY_BOROUGH = _CLEAN + """
SELECT z.Borough AS borough, strftime(pickup_time, '%Y-%m') AS month, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE hour(pickup_time) <= 5)::BIGINT AS night_trips,
       count(*) FILTER (WHERE hour(pickup_time) <= 5) / count(*) AS night_share
FROM keyed k LEFT JOIN zones z ON z.LocationID = k.PULocationID GROUP BY ALL"""

VENDOR_DAILY_SUMMARY = _CLEAN + """
SELECT a.VendorID, l.label AS vendor_name, pickup_date, trips, revenue, stored_share
FROM (SELECT VendorID, CAST(pickup_time AS DATE) AS pickup_date, count(*)::BIGINT AS trips,
             sum(total_amount) AS revenue, avg(CASE WHEN store_and_fwd = 'Y' THEN 1.0 ELSE 0.0 END) AS stored_share
      FROM keyed GROUP BY ALL) a
LEFT JOIN code_labels l ON l.code_set = 'VendorID' AND l.code = a.VendorID"""

HOURLY_TRIP_SERIES = _CLEAN + """
SELECT h AS hour_start, count(k.TripID)::BIGINT AS trips, coalesce(sum(k.total_amount), 0.0) AS revenue
FROM generate_series(TIMESTAMP '2020-01-01 00:00:00', TIMESTAMP '2020-12-31 23:00:00', INTERVAL 1 HOUR) g(h)
LEFT JOIN keyed k ON date_trunc('hour', k.pickup_time) = g.h GROUP BY 1"""

TRIPS_BY_WEEKDAY_HOUR = _CLEAN + """
SELECT w AS weekday, h AS hour, count(k.TripID)::BIGINT AS trips, avg(k.distance) AS avg_distance
FROM range(1, 8) a(w) CROSS JOIN range(0, 24) b(h)
LEFT JOIN keyed k ON isodow(k.pickup_time) = a.w AND hour(k.pickup_time) = b.h GROUP BY 1, 2"""

ZONE_NET_FLOW_BY_DAY = _CLEAN + """
SELECT zone_id, day, sum(p)::BIGINT AS pickups, sum(d)::BIGINT AS dropoffs, (sum(d) - sum(p))::BIGINT AS net
FROM (SELECT PULocationID AS zone_id, CAST(pickup_time AS DATE) AS day, 1 AS p, 0 AS d FROM keyed
      UNION ALL SELECT DOLocationID, CAST(dropoff_time AS DATE), 0, 1 FROM keyed) GROUP BY 1, 2"""

FIRST_LAST_TRIP_PER_ZONE_DAY = _CLEAN + """
SELECT PULocationID AS pickup_zone_id, CAST(pickup_time AS DATE) AS pickup_date,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
       arg_min(TripID, (pickup_time, TripID)) AS first_trip_id, arg_min(TripID, (-epoch(pickup_time), TripID)) AS last_trip_id
FROM keyed GROUP BY 1, 2"""

ZONE_PICKUP_GAPS = _CLEAN + """
SELECT pickup_zone_id, pickup_date, count(*)::BIGINT AS pickups, max(gap)::BIGINT AS max_gap_seconds,
       avg(gap) AS avg_gap_seconds
FROM (SELECT PULocationID AS pickup_zone_id, CAST(pickup_time AS DATE) AS pickup_date,
             epoch(pickup_time) - epoch(lag(pickup_time) OVER (PARTITION BY PULocationID, CAST(pickup_time AS DATE)
                                                               ORDER BY pickup_time)) AS gap
      FROM keyed) GROUP BY 1, 2"""

TRIP_DURATION_BY_ZONE_HOUR = _CLEAN + """
SELECT PULocationID AS pickup_zone_id, hour(pickup_time) AS hour, count(*)::BIGINT AS trips,
       avg(m) AS avg_minutes, min(m) AS min_minutes, max(m) AS max_minutes,
       sum(distance) FILTER (WHERE m > 0) / sum(m / 60.0) FILTER (WHERE m > 0) AS avg_mph
FROM (SELECT *, (epoch(dropoff_time) - epoch(pickup_time)) / 60.0 AS m FROM keyed) GROUP BY 1, 2"""

BUSIEST_ZONES_BY_HOUR = _CLEAN + """
SELECT hour, CAST(rank AS INTEGER) AS rank, pickup_zone_id, trips FROM (
  SELECT hour, pickup_zone_id, trips, row_number() OVER (PARTITION BY hour ORDER BY trips DESC, pickup_zone_id) AS rank
  FROM (SELECT hour(pickup_time) AS hour, PULocationID AS pickup_zone_id, count(*)::BIGINT AS trips
        FROM keyed GROUP BY 1, 2)) WHERE rank <= 5"""

TOP_ZONE_PAIRS = _CLEAN + """
SELECT CAST(rank AS INTEGER) AS rank, pickup_zone_id, dropoff_zone_id, trips, avg_distance, revenue FROM (
  SELECT *, row_number() OVER (ORDER BY trips DESC, pickup_zone_id, dropoff_zone_id) AS rank
  FROM (SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, count(*)::BIGINT AS trips,
               avg(distance) AS avg_distance, sum(total_amount) AS revenue FROM keyed GROUP BY 1, 2))
WHERE rank <= 100"""

MOST_LIKELY_DROPOFF_ZONE = _CLEAN + """
SELECT pickup_zone_id, hour, dropoff_zone_id, trips, top_trips, top_trips / trips AS top_share FROM (
  SELECT pickup_zone_id, hour, DOLocationID AS dropoff_zone_id, n AS top_trips,
         sum(n) OVER (PARTITION BY pickup_zone_id, hour)::BIGINT AS trips,
         row_number() OVER (PARTITION BY pickup_zone_id, hour ORDER BY n DESC, DOLocationID) AS r
  FROM (SELECT PULocationID AS pickup_zone_id, hour(pickup_time) AS hour, DOLocationID, count(*)::BIGINT AS n
        FROM keyed GROUP BY 1, 2, 3)) WHERE r = 1"""

PASSENGER_COUNT_DISTRIBUTION = _CLEAN + """
SELECT trip_type, passengers, count(*)::BIGINT AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_type) AS share, avg(total_amount) AS avg_total
FROM keyed GROUP BY 1, 2"""

DISTANCE_BAND_HISTOGRAM = _CLEAN + """
SELECT band, band_start, count(*)::BIGINT AS trips, avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total
FROM (SELECT *, CASE WHEN distance < 0 THEN 'below_0' WHEN distance < 1 THEN '[0,1)' WHEN distance < 2 THEN '[1,2)'
                     WHEN distance < 5 THEN '[2,5)' WHEN distance < 10 THEN '[5,10)' WHEN distance < 20 THEN '[10,20)'
                     WHEN distance < 50 THEN '[20,50)' ELSE '[50, infinity)' END AS band,
                CASE WHEN distance < 0 THEN NULL WHEN distance < 1 THEN 0.0 WHEN distance < 2 THEN 1.0
                     WHEN distance < 5 THEN 2.0 WHEN distance < 10 THEN 5.0 WHEN distance < 20 THEN 10.0
                     WHEN distance < 50 THEN 20.0 ELSE 50.0 END AS band_start FROM keyed) GROUP BY 1, 2"""

FARE_PERCENTILES_BY_RATE = _CLEAN + """
SELECT RatecodeID, count(*)::BIGINT AS trips,
       quantile_disc(fare_amount, 0.25) AS p25, quantile_disc(fare_amount, 0.5) AS p50,
       quantile_disc(fare_amount, 0.9) AS p90, quantile_disc(fare_amount, 0.99) AS p99
FROM keyed GROUP BY 1"""

TRIP_SPEED_OUTLIERS = _CLEAN + """
SELECT TripID, distance, s AS seconds, CASE WHEN s > 0 THEN distance / (s / 3600.0) END AS mph,
       CASE WHEN s <= 0 THEN 'no_time' ELSE 'too_fast' END AS kind
FROM (SELECT *, CAST(epoch(dropoff_time) - epoch(pickup_time) AS BIGINT) AS s FROM keyed)
WHERE distance > 0 AND (s <= 0 OR distance / (s / 3600.0) > 100)"""

FARE_TOTAL_MISMATCH = _CLEAN + """
SELECT TripID, total_amount, parts_sum, round(total_amount - parts_sum, 2) AS difference
FROM (SELECT TripID, total_amount, round(fare_amount + extra + mta_tax + tip_amount + tolls_amount
        + improvement_surcharge + congestion_surcharge, 2) AS parts_sum FROM keyed)
WHERE abs(total_amount - parts_sum) > 0.005"""

DECODED_TRIP_CODES = _CLEAN + """
SELECT TripID, v.label AS vendor, r.label AS rate, p.label AS payment, t.label AS trip_kind,
       CASE store_and_fwd WHEN 'Y' THEN true WHEN 'N' THEN false END AS stored
FROM keyed k
LEFT JOIN code_labels v ON v.code_set = 'VendorID' AND v.code = k.VendorID
LEFT JOIN code_labels r ON r.code_set = 'RatecodeID' AND r.code = k.RatecodeID
LEFT JOIN code_labels p ON p.code_set = 'payment_type' AND p.code = k.payment_type
LEFT JOIN code_labels t ON t.code_set = 'trip_type' AND t.code = k.trip_type"""

DUPLICATE_TRIP_GROUPS = """
SELECT *, count(*)::BIGINT AS copies FROM trip_records GROUP BY ALL HAVING count(*) > 1"""

NEAR_DUPLICATE_TRIPS = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       count(*)::BIGINT AS variants, min(total_amount) AS min_total, max(total_amount) AS max_total
FROM (SELECT DISTINCT * FROM trip_records) GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) >= 2"""

UNLABELLED_CODES = """
SELECT code_set, code, count(*)::BIGINT AS trips FROM (
  SELECT 'VendorID' AS code_set, VendorID AS code FROM trip_records UNION ALL
  SELECT 'RatecodeID', RatecodeID FROM trip_records UNION ALL
  SELECT 'payment_type', payment_type FROM trip_records UNION ALL
  SELECT 'trip_type', trip_type FROM trip_records) c
WHERE code IS NOT NULL AND NOT isnan(code)
  AND NOT EXISTS (SELECT 1 FROM code_labels l WHERE l.code_set = c.code_set AND CAST(l.code AS DOUBLE) = c.code)
GROUP BY 1, 2"""

ZONE_NAME_COLLISIONS = _CLEAN + """
SELECT Zone, list_sort(list(DISTINCT LocationID)) AS zone_ids, CAST(count(DISTINCT LocationID) AS INTEGER) AS ids
FROM zones GROUP BY Zone HAVING count(DISTINCT LocationID) >= 2"""

REVENUE_ROLLUP_BOROUGH_ZONE = _CLEAN + """
SELECT CASE grouping(z.Borough, k.PULocationID) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS level,
       z.Borough AS borough, k.PULocationID AS pickup_zone_id, count(*)::BIGINT AS trips, sum(total_amount) AS revenue
FROM keyed k JOIN zones z ON z.LocationID = k.PULocationID
GROUP BY ROLLUP (z.Borough, k.PULocationID)"""

REVENUE_CUBE = _CLEAN + """
SELECT z.Borough AS borough, k.payment_type, strftime(pickup_time, '%Y-%m') AS month,
       CAST(grouping(z.Borough, k.payment_type, strftime(pickup_time, '%Y-%m')) AS INTEGER) AS grouping_id,
       count(*)::BIGINT AS trips, sum(total_amount) AS revenue
FROM keyed k LEFT JOIN zones z ON z.LocationID = k.PULocationID
GROUP BY CUBE (z.Borough, k.payment_type, strftime(pickup_time, '%Y-%m'))"""

ZONE_REVENUE_RANK_BY_BOROUGH = _CLEAN + """
SELECT borough, CAST(rank AS INTEGER) AS rank, pickup_zone_id, pickup_zone, revenue,
       CASE WHEN total <> 0 THEN revenue / total END AS revenue_share FROM (
  SELECT z.Borough AS borough, k.PULocationID AS pickup_zone_id, z.Zone AS pickup_zone, sum(total_amount) AS revenue,
         sum(sum(total_amount)) OVER (PARTITION BY z.Borough) AS total,
         row_number() OVER (PARTITION BY z.Borough ORDER BY sum(total_amount) DESC, k.PULocationID) AS rank
  FROM keyed k JOIN zones z ON z.LocationID = k.PULocationID GROUP BY 1, 2, 3) WHERE rank <= 5"""

ZONE_DEMAND_ROLLING_7D = _CLEAN + """
SELECT pickup_zone_id, pickup_date, pickups,
       avg(pickups) OVER (PARTITION BY pickup_zone_id ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM (SELECT z.pickup_zone_id, CAST(d.day AS DATE) AS pickup_date, count(k.TripID)::BIGINT AS pickups
      FROM (SELECT DISTINCT PULocationID AS pickup_zone_id FROM keyed WHERE year(pickup_time) = 2020) z
      CROSS JOIN generate_series(DATE '2020-01-01', DATE '2020-12-31', INTERVAL 1 DAY) d(day)
      LEFT JOIN keyed k ON k.PULocationID = z.pickup_zone_id AND CAST(k.pickup_time AS DATE) = CAST(d.day AS DATE)
      GROUP BY 1, 2)"""

TRIP_ANOMALY_SUMMARY = _CLEAN + """
, flags AS (
  SELECT k.*, (SELECT count(*) FROM zones z WHERE z.LocationID = k.PULocationID) > 0 AS pu_known,
              (SELECT count(*) FROM zones z WHERE z.LocationID = k.DOLocationID) > 0 AS do_known FROM keyed k),
counts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE pickup_time < TIMESTAMP '2020-01-01' OR pickup_time >= TIMESTAMP '2021-01-01') AS a,
    count(*) FILTER (WHERE dropoff_time < pickup_time) AS b,
    count(*) FILTER (WHERE dropoff_time = pickup_time) AS c,
    count(*) FILTER (WHERE epoch(dropoff_time) - epoch(pickup_time) > 86400) AS d,
    count(*) FILTER (WHERE distance = 0) AS e,
    count(*) FILTER (WHERE total_amount < 0) AS f,
    count(*) FILTER (WHERE total_amount = 0) AS g,
    count(*) FILTER (WHERE NOT pu_known OR NOT do_known) AS h FROM flags)
SELECT rule, trips::BIGINT AS trips, CASE WHEN n > 0 THEN trips / n ELSE 0.0 END AS share FROM counts,
  (VALUES ('pickup_outside_2020'), ('dropoff_before_pickup'), ('zero_duration'), ('over_24_hours'),
          ('zero_distance'), ('negative_total'), ('zero_total'), ('unknown_zone')) r(rule),
  LATERAL (SELECT CASE rule WHEN 'pickup_outside_2020' THEN a WHEN 'dropoff_before_pickup' THEN b
     WHEN 'zero_duration' THEN c WHEN 'over_24_hours' THEN d WHEN 'zero_distance' THEN e WHEN 'negative_total' THEN f
     WHEN 'zero_total' THEN g ELSE h END AS trips)"""

NULL_PROFILE = """
SELECT 'trip_records' AS table_name, column_name, missing::BIGINT AS missing, missing > 0 AS has_missing,
       missing = n AND n > 0 AS all_missing
FROM (UNPIVOT (SELECT count(*) AS n,
  count(*) FILTER (WHERE VendorID IS NULL OR isnan(VendorID)) AS VendorID,
  count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS lpep_pickup_datetime,
  count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS lpep_dropoff_datetime,
  count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS store_and_fwd_flag,
  count(*) FILTER (WHERE RatecodeID IS NULL OR isnan(RatecodeID)) AS RatecodeID,
  count(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
  count(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID,
  count(*) FILTER (WHERE passenger_count IS NULL OR isnan(passenger_count)) AS passenger_count,
  count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance)) AS trip_distance,
  count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS fare_amount,
  count(*) FILTER (WHERE extra IS NULL OR isnan(extra)) AS extra,
  count(*) FILTER (WHERE mta_tax IS NULL OR isnan(mta_tax)) AS mta_tax,
  count(*) FILTER (WHERE tip_amount IS NULL OR isnan(tip_amount)) AS tip_amount,
  count(*) FILTER (WHERE tolls_amount IS NULL OR isnan(tolls_amount)) AS tolls_amount,
  count(*) FILTER (WHERE ehail_fee IS NULL OR isnan(ehail_fee)) AS ehail_fee,
  count(*) FILTER (WHERE improvement_surcharge IS NULL OR isnan(improvement_surcharge)) AS improvement_surcharge,
  count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS total_amount,
  count(*) FILTER (WHERE payment_type IS NULL OR isnan(payment_type)) AS payment_type,
  count(*) FILTER (WHERE trip_type IS NULL OR isnan(trip_type)) AS trip_type,
  count(*) FILTER (WHERE congestion_surcharge IS NULL OR isnan(congestion_surcharge)) AS congestion_surcharge
  FROM trip_records) ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'zone_lookup', column_name, missing::BIGINT, missing > 0, missing = n AND n > 0
FROM (UNPIVOT (SELECT count(*) AS n,
  count(*) FILTER (WHERE LocationID IS NULL) AS LocationID,
  count(*) FILTER (WHERE Borough IS NULL) AS Borough,
  count(*) FILTER (WHERE Zone IS NULL) AS Zone,
  count(*) FILTER (WHERE service_zone IS NULL) AS service_zone,
  count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS latitude,
  count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS longitude
  FROM zone_lookup) ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE missing)"""

ZONE_STRAIGHT_LINE_CHECK = _CLEAN + """
SELECT TripID, pickup_zone_id, dropoff_zone_id, distance, straight_miles FROM (
  SELECT k.TripID, k.PULocationID AS pickup_zone_id, k.DOLocationID AS dropoff_zone_id, k.distance,
         2 * 3958.8 * asin(sqrt(least(1.0, pow(sin(radians(d.latitude - p.latitude) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - p.longitude) / 2), 2))))
           AS straight_miles
  FROM keyed k JOIN zones p ON p.LocationID = k.PULocationID JOIN zones d ON d.LocationID = k.DOLocationID
  WHERE k.PULocationID <> k.DOLocationID) WHERE distance < 0.9 * straight_miles"""

# Query name -> reference SQL, for the statements above.
BY_QUERY = {
    "clean_stage_trips": CLEAN_STAGE_TRIPS,
    "clean_stage_zones": CLEAN_STAGE_ZONES,
    "locations_table": LOCATIONS_TABLE,
    "keyed_trips": KEYED_TRIPS,
    "admin_table": ADMIN_TABLE,
    "payments_table": PAYMENTS_TABLE,
    "trips_table": TRIPS_TABLE,
    "unmatched_zone_trips": UNMATCHED_ZONE_TRIPS,
    "long_trips_all": LONG_TRIPS_ALL,
    "long_trips_sample": LONG_TRIPS_SAMPLE,
    "revenue_by_zone_month": REVENUE_BY_ZONE_MONTH,
    "revenue_by_borough_day": REVENUE_BY_BOROUGH_DAY,
    "cumulative_revenue_by_day": CUMULATIVE_REVENUE_BY_DAY,
    "payment_mix_by_month": PAYMENT_MIX_BY_MONTH,
    "tip_rate_by_pickup_zone": TIP_RATE_BY_PICKUP_ZONE,
    "airport_trip_share_by_month": AIRPORT_TRIP_SHARE_BY_MONTH,
    "congestion_revenue_by_month": CONGESTION_REVENUE_BY_MONTH,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX,
    "night_trip_share_by_borough": NIGHT_TRIP_SHARE_BY_BOROUGH,
    "vendor_daily_summary": VENDOR_DAILY_SUMMARY,
    "hourly_trip_series": HOURLY_TRIP_SERIES,
    "trips_by_weekday_hour": TRIPS_BY_WEEKDAY_HOUR,
    "zone_net_flow_by_day": ZONE_NET_FLOW_BY_DAY,
    "first_last_trip_per_zone_day": FIRST_LAST_TRIP_PER_ZONE_DAY,
    "zone_pickup_gaps": ZONE_PICKUP_GAPS,
    "trip_duration_by_zone_hour": TRIP_DURATION_BY_ZONE_HOUR,
    "busiest_zones_by_hour": BUSIEST_ZONES_BY_HOUR,
    "top_zone_pairs": TOP_ZONE_PAIRS,
    "most_likely_dropoff_zone": MOST_LIKELY_DROPOFF_ZONE,
    "passenger_count_distribution": PASSENGER_COUNT_DISTRIBUTION,
    "distance_band_histogram": DISTANCE_BAND_HISTOGRAM,
    "fare_percentiles_by_rate": FARE_PERCENTILES_BY_RATE,
    "trip_speed_outliers": TRIP_SPEED_OUTLIERS,
    "fare_total_mismatch": FARE_TOTAL_MISMATCH,
    "decoded_trip_codes": DECODED_TRIP_CODES,
    "duplicate_trip_groups": DUPLICATE_TRIP_GROUPS,
    "near_duplicate_trips": NEAR_DUPLICATE_TRIPS,
    "unlabelled_codes": UNLABELLED_CODES,
    "zone_name_collisions": ZONE_NAME_COLLISIONS,
    "revenue_rollup_borough_zone": REVENUE_ROLLUP_BOROUGH_ZONE,
    "revenue_cube": REVENUE_CUBE,
    "zone_revenue_rank_by_borough": ZONE_REVENUE_RANK_BY_BOROUGH,
    "zone_demand_rolling_7d": ZONE_DEMAND_ROLLING_7D,
    "trip_anomaly_summary": TRIP_ANOMALY_SUMMARY,
    "null_profile": NULL_PROFILE,
    "zone_straight_line_check": ZONE_STRAIGHT_LINE_CHECK,
}
