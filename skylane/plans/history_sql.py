"""Reference SQL for DuckDB of the jobs on flight history, forecast drift, unpriced itineraries and training table updates.

Written as brute force: every pair of rows is compared, then counted or the best one taken.
"""

from __future__ import annotations

from skylane.plans.oracles import FLIGHTS, MATCHES, STORED_FORECASTS, TRAINING_TABLE_CTE, VALID_REQUESTS, VARIANTS

_TIME = "try_strptime(substr({}, 1, 19), '%Y-%m-%dT%H:%M:%S')".format

STATES = """
states AS (
  SELECT carrier, flight_number, departure_airport, arrival_airport, flight_date, departure_local, arrival_local,
         status, departure_gate_delay, arrival_gate_delay, fetch_id, fetched_at
  FROM (SELECT f.carrierFsCode AS carrier, f.flightNumber AS flight_number, f.departureAirportFsCode AS departure_airport,
               f.arrivalAirportFsCode AS arrival_airport,
               CAST(try_strptime(substr(f.departureDate.dateLocal, 1, 10), '%Y-%m-%d') AS DATE) AS flight_date,
               f.departureDate.dateLocal AS departure_local, f.arrivalDate.dateLocal AS arrival_local, f.status AS status,
               coalesce(f.delays.departureGateDelayMinutes, 0) AS departure_gate_delay,
               coalesce(f.delays.arrivalGateDelayMinutes, 0) AS arrival_gate_delay, fetch_id, fetched_at, position
        FROM (SELECT fetch_id, fetched_at, unnest(flightStatuses) AS f,
                     generate_subscripts(flightStatuses, 1) AS position FROM route_status))
  WHERE carrier IS NOT NULL AND flight_number IS NOT NULL AND departure_airport IS NOT NULL
    AND arrival_airport IS NOT NULL AND flight_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_number, departure_airport, arrival_airport, flight_date
                             ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1)"""

PUNCTUALITY = "WITH " + STATES + """
SELECT s.carrier, s.flight_number, s.departure_airport, s.arrival_airport, s.flight_date,
       count(h.status) AS observations,
       count(*) FILTER (h.status = 'L' AND h.departure_gate_delay < 15) AS punctual,
       count(*) FILTER (h.status = 'L' AND h.departure_gate_delay BETWEEN 15 AND 29) AS late15,
       count(*) FILTER (h.status = 'L' AND h.departure_gate_delay BETWEEN 30 AND 44) AS late30,
       count(*) FILTER (h.status = 'L' AND h.departure_gate_delay >= 45) AS late45,
       count(*) FILTER (h.status = 'C') AS cancelled, count(*) FILTER (h.status = 'D') AS diverted,
       avg(late) AS delay_mean, CASE WHEN count(late) = 1 THEN 0 ELSE stddev_samp(late) END AS delay_std,
       min(late) AS delay_min, max(late) AS delay_max
FROM states s LEFT JOIN (
  SELECT *, CASE WHEN status = 'L' AND departure_gate_delay > 0 THEN departure_gate_delay END AS late
  FROM states WHERE status IN ('L', 'C', 'D')) h
  ON h.carrier = s.carrier AND h.flight_number = s.flight_number AND h.departure_airport = s.departure_airport
 AND h.arrival_airport = s.arrival_airport AND s.flight_date - h.flight_date BETWEEN 1 AND 60
GROUP BY ALL"""

MISSED_CONNECTIONS = "WITH " + VARIANTS + "," + FLIGHTS.replace(
    "AS departure_gate_delay", "AS departure_gate_delay, coalesce(f.delays.arrivalGateDelayMinutes, 0) AS arrival_gate_delay") + f""",
trips AS (
  SELECT a.*, CAST(floor(date_diff('second', {_TIME('a.arrival_time')}, {_TIME('b.departure_time')}) / 60) AS INTEGER) AS layover_min
  FROM variant_rows a JOIN variant_rows b USING (request_id, connection_id)
  WHERE a.leg_no = 1 AND b.leg_no = 2 AND a.variant_no = 0 AND b.variant_no = 0)
SELECT request_id, connection_id, layover_min, count(f.status) AS n_flights,
       CASE WHEN layover_min IS NOT NULL THEN count(*) FILTER (f.arrival_gate_delay > layover_min) END AS n_missed,
       n_missed / nullif(n_flights, 0) AS risk
FROM trips t LEFT JOIN flights f
  ON f.status = 'L' AND f.carrier = t.carrier AND f.flight_number = t.flight_number
 AND f.departure_airport = t.departure_airport AND f.arrival_airport = t.arrival_airport
GROUP BY request_id, connection_id, layover_min"""

TRIPS_FROM_HISTORY = "WITH " + VALID_REQUESTS + "," + STATES + f""",
last_times AS (
  SELECT *, {_TIME('departure_local')} AS d, {_TIME('arrival_local')} AS a FROM states
  WHERE d IS NOT NULL AND a IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_number, departure_airport, arrival_airport
                             ORDER BY flight_date DESC) = 1),
flown AS (  -- every flight on each day a trip may use
  SELECT l.carrier, l.flight_number, l.departure_airport, l.arrival_airport, v.request_id, v.origin, v.destination, shift,
         v.departure_date + CAST(shift AS INTEGER) + CAST(d AS TIME) AS departs, departs + (a - d) AS lands,
         v.departure_date + INTERVAL 2 DAY AS too_late
  FROM valid v JOIN last_times l ON l.departure_airport = v.origin OR l.arrival_airport = v.destination, range(-3, 3) AS r(shift))
SELECT request_id, carrier AS carrier_1, flight_number AS number_1, departs AS departure_1, lands AS arrival_1,
       NULL AS via, NULL AS carrier_2, NULL AS number_2, NULL AS departure_2, NULL AS arrival_2, NULL AS layover_min
FROM flown WHERE shift = 0 AND departure_airport = origin AND arrival_airport = destination AND lands < too_late
UNION ALL
SELECT * FROM (
  SELECT x.request_id, x.carrier, x.flight_number, x.departs, x.lands, x.arrival_airport, y.carrier AS c2,
         y.flight_number AS n2, min(y.departs) AS d2, min(y.lands) AS a2,
         CAST(floor(date_diff('second', x.lands, min(y.departs)) / 60) AS INTEGER)
  FROM flown x JOIN flown y ON y.request_id = x.request_id AND y.departure_airport = x.arrival_airport
   AND y.arrival_airport = x.destination AND y.departs >= x.lands + INTERVAL 45 MINUTE
  WHERE x.shift = 0 AND x.departure_airport = x.origin AND x.arrival_airport NOT IN (x.origin, x.destination)
  GROUP BY x.request_id, x.carrier, x.flight_number, x.departs, x.lands, x.arrival_airport, y.carrier, y.flight_number, x.too_late
  HAVING min(y.lands) < x.too_late)"""

FORECAST_DRIFT = "WITH " + STORED_FORECASTS.replace(
    "FROM forecasts", "FROM (SELECT * FROM forecasts UNION ALL BY NAME SELECT * FROM forecast_sweeps)") + """,
hours AS (
  SELECT airport, dt, fetched_at, nullif(temp, 'nan') AS temp, nullif(wind_speed, 'nan') AS wind, condition
  FROM forecast_slots WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY forecast_id, dt ORDER BY slot_no) = 1)
SELECT CAST(floor((a.dt - date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', a.fetched_at))) / 86400) AS INTEGER) AS lead_day,
       count(*) AS n_slots, avg(abs(a.temp - b.temp)) AS temp_change, avg(abs(a.wind - b.wind)) AS wind_change,
       100 * avg(CAST(a.condition <> b.condition AS INTEGER)) AS condition_changed
FROM hours a JOIN hours b ON b.airport = a.airport AND b.dt = a.dt AND b.fetched_at > a.fetched_at
WHERE NOT EXISTS (SELECT 1 FROM hours c WHERE c.airport = b.airport AND c.dt = b.dt AND c.fetched_at > b.fetched_at)
GROUP BY 1"""

_SAME_TIME = ("o.request_id = c.request_id AND c_d1 IS NOT DISTINCT FROM dep_1 AND c_a1 IS NOT DISTINCT FROM arr_1 "
              "AND c_d2 IS NOT DISTINCT FROM dep_2 AND c_a2 IS NOT DISTINCT FROM arr_2")
_SAME_CARRIERS = _SAME_TIME + " AND carrier_1 IS NOT DISTINCT FROM code_1 AND carrier_2 IS NOT DISTINCT FROM code_2"
_SAME_TRIP = ("request_id = c.request_id AND connection_id = c.connection_id AND variant_1 = c.variant_1 "
              "AND variant_2 IS NOT DISTINCT FROM c.variant_2")

UNPRICED = MATCHES + f"""
SELECT request_id, connection_id, variant_1, variant_2,
       CASE WHEN request_id NOT IN (SELECT request_id FROM fare_offers) THEN 'no_offer_file'
            WHEN NOT EXISTS (SELECT 1 FROM normalized o WHERE {_SAME_TIME}) THEN 'no_time_match'
            WHEN NOT EXISTS (SELECT 1 FROM normalized o WHERE {_SAME_CARRIERS}) THEN 'carrier_mismatch'
            WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.{_SAME_TRIP}) THEN 'number_mismatch'
            WHEN NOT EXISTS (SELECT 1 FROM matched m WHERE m.{_SAME_TRIP}) THEN 'offer_taken'
            ELSE 'no_price' END AS reason
FROM classed c WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.{_SAME_TRIP} AND m.price IS NOT NULL)"""

_BEFORE_CUTOFF = TRAINING_TABLE_CTE
for _table in ("route_status", "forecasts", "route_ratings"):
    _BEFORE_CUTOFF = _BEFORE_CUTOFF.replace(
        f"FROM {_table}", f"FROM (SELECT * FROM {_table} WHERE fetched_at < TIMESTAMP '2024-04-01')")

TRAINING_CHANGES = f"""
WITH whole AS (WITH {TRAINING_TABLE_CTE} SELECT * FROM training), old AS (WITH {_BEFORE_CUTOFF} SELECT * FROM training)
SELECT CASE WHEN status_id IN (SELECT status_id FROM old) THEN 'changed' ELSE 'added' END AS change, *
FROM (SELECT * FROM whole EXCEPT ALL SELECT * FROM old)"""

HISTORY_SQL = {
    "unpriced_itineraries": UNPRICED,
    "refresh_training_table": TRAINING_CHANGES,
}
