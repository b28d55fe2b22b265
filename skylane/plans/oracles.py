"""Reference SQL for DuckDB, one statement per job, over the raw tables registered as
views under their names. Each states what its job returns in plain set logic,
often brute force (every candidate pair, then a row_number), so the tests can
compare the Spark plans with an independent formulation."""

from __future__ import annotations


def _code(expr: str) -> str:
    return f"upper(trim({expr}))"


def _num(expr: str) -> str:
    return f"CAST(TRY_CAST({expr} AS INTEGER) AS VARCHAR)"


def _ts_parts(ts: str) -> str:
    return " || '-' || ".join(f"CAST({f}({ts}) AS VARCHAR)" for f in ("year", "month", "day", "hour"))


STATUS_ID = (f"{_code('request.departureAirport.fsCode')} || '-' || "
             f"{_code('request.arrivalAirport.fsCode')} || '-' || {_num('request.date.year')}"
             f" || '-' || {_num('request.date.month')} || '-' || {_num('request.date.day')}"
             f" || '-' || CAST(request.hourOfDay.interpreted AS VARCHAR)")

# Stored status documents: first fetch per status_id.
STORED_STATUS = f"""
status_docs AS (
  SELECT {STATUS_ID} AS status_id,
         {_code('request.departureAirport.fsCode')} AS departure_airport,
         {_code('request.arrivalAirport.fsCode')} AS arrival_airport,
         TRY_CAST(request.date.year AS INTEGER) AS year,
         TRY_CAST(request.date.month AS INTEGER) AS month,
         TRY_CAST(request.date.day AS INTEGER) AS day,
         TRY_CAST(request.date.interpreted AS DATE) AS flight_date,
         request.hourOfDay.interpreted AS hour_of_day,
         request.numHours.interpreted AS num_hours,
         fetch_id, fetched_at, len(flightStatuses) AS n_flights, flightStatuses
  FROM route_status WHERE len(flightStatuses) > 0),
stored_status AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at, fetch_id) AS rn
    FROM status_docs) WHERE rn = 1)"""

FLIGHTS = STORED_STATUS + """,
flights AS (
  SELECT status_id, f.flightId AS flight_id, departure_airport, arrival_airport, year, month, day,
         f.carrierFsCode AS carrier, f.flightNumber AS flight_number,
         f.carrierFsCode || f.flightNumber AS designator,
         f.departureDate.dateLocal AS departure_local, f.departureDate.dateUtc AS departure_utc,
         f.arrivalDate.dateLocal AS arrival_local, f.arrivalDate.dateUtc AS arrival_utc,
         f.schedule.flightType AS flight_type, f.status AS status,
         coalesce(f.delays.departureGateDelayMinutes, 0) AS departure_gate_delay
  FROM (SELECT *, unnest(flightStatuses) AS f FROM stored_status))"""

RATING_MEASURES = [("punctual", "punctual"), ("late15", "late15"), ("late30", "late30"),
                   ("late45", "late45"), ("delayMean", "delay_mean"),
                   ("delayStandardDeviation", "delay_std"), ("delayMin", "delay_min"),
                   ("delayMax", "delay_max"), ("allPunctualCumulative", "all_punctual_cumulative"),
                   ("allPunctualStars", "all_punctual_stars"),
                   ("allDelayCumulative", "all_delay_cumulative"),
                   ("allDelayStars", "all_delay_stars")]
_MEASURE_SELECT = ", ".join(f"r.{a} AS {b}" for a, b in RATING_MEASURES)
MEASURE_NAMES = ", ".join(b for _, b in RATING_MEASURES)

RATING_CANDIDATES = f"""
rating_candidates AS (
  SELECT r.departureAirportFsCode || '-' || r.arrivalAirportFsCode || '-' || r.airlineFsCode
           || '-' || r.flightNumber AS rating_id,
         r.departureAirportFsCode AS departure_airport, r.arrivalAirportFsCode AS arrival_airport,
         r.airlineFsCode AS carrier, r.flightNumber AS flight_number,
         fetch_id, fetched_at, pos, {_MEASURE_SELECT}
  FROM (SELECT fetch_id, fetched_at, unnest(ratings) AS r,
               generate_subscripts(ratings, 1) AS pos FROM route_ratings))"""


def _ratings(order: str) -> str:
    return RATING_CANDIDATES + f""",
stored_ratings AS (
  SELECT rating_id, departure_airport, arrival_airport, carrier, flight_number, fetch_id,
         {MEASURE_NAMES} FROM (
    SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY {order}) AS rn
    FROM rating_candidates) WHERE rn = 1)"""


STORED_RATINGS = _ratings("fetched_at, fetch_id, pos")

STORED_FORECASTS = f"""
forecast_docs AS (
  SELECT {_code('airport')} || '-' || {_ts_parts('fetched_at')} AS forecast_id,
         {_code('airport')} AS airport, fetch_id, fetched_at, list,
         coalesce(CAST(city.timezone AS BIGINT), 0) AS tz
  FROM forecasts WHERE len(list) > 0),
stored_forecasts AS (
  SELECT forecast_id, airport, fetch_id, fetched_at, list, tz, len(list) AS n_slots,
         list[1].dt + tz AS dt_0, list[len(list)].dt + tz AS dt_1,
         list[1].dt AS dt_0_utc, list[len(list)].dt AS dt_1_utc FROM (
    SELECT *, row_number() OVER (PARTITION BY forecast_id ORDER BY fetched_at, fetch_id) AS rn
    FROM forecast_docs) WHERE rn = 1),
forecast_slots AS (
  SELECT forecast_id, airport, fetch_id, fetched_at, dt_0, dt_1, dt_0_utc, dt_1_utc,
         slot_no - 1 AS slot_no, s.dt AS dt, s.dt + tz AS dt_local,
         s.main.temp AS temp, s.main.humidity AS humidity, s.main.pressure AS pressure,
         s.weather[1].main AS condition, s.wind.speed AS wind_speed, s.wind.deg AS wind_deg
  FROM (SELECT *, unnest(list) AS s, generate_subscripts(list, 1) AS slot_no
        FROM stored_forecasts))"""


def _epoch(text: str) -> str:
    return (f"date_diff('second', TIMESTAMP '1970-01-01', "
            f"try_strptime(substr({text}, 1, 19), '%Y-%m-%dT%H:%M:%S'))")


def weather_lookup(rows: str, airport: str, t: str, tolerance: int) -> str:
    """Brute force: every snapshot with dt_1 >= t, the first one; then its first slot in range."""
    return f"""
candidates AS (
  SELECT x.key_a, x.key_b, x.t, s.forecast_id, row_number() OVER (
           PARTITION BY x.key_a, x.key_b ORDER BY s.dt_1, s.fetched_at, s.fetch_id) AS rn
  FROM (SELECT *, {t} AS t FROM {rows}) x
  JOIN stored_forecasts s ON s.airport = x.{airport} AND s.dt_1 >= x.t),
chosen AS (SELECT key_a, key_b, t, forecast_id FROM candidates WHERE rn = 1),
slot_hits AS (
  SELECT c.key_a, c.key_b, c.forecast_id, f.dt_local AS slot_dt_local, f.temp, f.humidity,
         f.pressure, f.condition, f.wind_speed, f.wind_deg,
         row_number() OVER (PARTITION BY c.key_a, c.key_b ORDER BY f.slot_no) AS rn
  FROM chosen c JOIN forecast_slots f
    ON f.forecast_id = c.forecast_id AND abs(f.dt_local - c.t) < {tolerance}),
weather AS (
  SELECT c.key_a, c.key_b, c.forecast_id, h.slot_dt_local, h.temp, h.humidity, h.pressure,
         h.condition, h.wind_speed, h.wind_deg
  FROM chosen c LEFT JOIN (SELECT * FROM slot_hits WHERE rn = 1) h
    ON h.key_a = c.key_a AND h.key_b = c.key_b)"""


KEYED_FLIGHTS = """
keyed AS (SELECT status_id AS key_a, flight_id AS key_b, departure_airport, departure_local
          FROM flights)"""

WEATHER_AT_DEPARTURE = ("WITH " + FLIGHTS + "," + STORED_FORECASTS + "," + KEYED_FLIGHTS + "," +
                        weather_lookup("keyed", "departure_airport", _epoch("departure_local"), 5500)
                        + """
SELECT f.status_id, f.flight_id, w.forecast_id, w.slot_dt_local, w.temp, w.humidity, w.pressure,
       w.condition, w.wind_speed, w.wind_deg
FROM flights f LEFT JOIN weather w ON w.key_a = f.status_id AND w.key_b = f.flight_id""")

TRAINING_COLUMNS = ("f.status_id, f.flight_id, f.departure_airport, f.arrival_airport, f.year, "
                    "f.month, f.day, f.carrier, f.flight_number, f.designator, f.departure_local, "
                    "f.departure_utc, f.arrival_local, f.arrival_utc, f.flight_type, f.status, "
                    "f.departure_gate_delay, w.temp, w.humidity, w.pressure, w.condition, "
                    "w.wind_speed, w.wind_deg, " + ", ".join(f"r.{b}" for _, b in RATING_MEASURES))

TRAINING_TABLE_CTE = FLIGHTS + "," + STORED_FORECASTS + "," + STORED_RATINGS + "," + \
    KEYED_FLIGHTS + "," + weather_lookup("keyed", "departure_airport", _epoch("departure_local"), 5500) + f""",
training AS (
  SELECT {TRAINING_COLUMNS}
  FROM flights f
  LEFT JOIN weather w ON w.key_a = f.status_id AND w.key_b = f.flight_id
  LEFT JOIN stored_ratings r ON r.departure_airport = f.departure_airport
   AND r.arrival_airport = f.arrival_airport AND r.carrier = f.carrier
   AND r.flight_number = f.flight_number)"""

VALID_REQUESTS = """
checked AS (
  SELECT request_id, submitted_at, upper(trim(origin)) AS origin,
         upper(trim(destination)) AS destination,
         CASE WHEN regexp_full_match(departure_date, '[0-9]{8}')
              THEN CAST(try_strptime(departure_date, '%Y%m%d') AS DATE) END AS departure_date,
         w_price AS raw_p, w_delay AS raw_r, w_duration AS raw_d,
         CASE WHEN regexp_full_match(w_price, '[+-]?[0-9]+') THEN TRY_CAST(w_price AS INTEGER) END AS w_price,
         CASE WHEN regexp_full_match(w_delay, '[+-]?[0-9]+') THEN TRY_CAST(w_delay AS INTEGER) END AS w_delay,
         CASE WHEN regexp_full_match(w_duration, '[+-]?[0-9]+') THEN TRY_CAST(w_duration AS INTEGER) END AS w_duration
  FROM search_requests),
reasoned AS (
  SELECT request_id, origin, destination, departure_date, w_price, w_delay, w_duration,
    CASE WHEN departure_date IS NULL THEN 'no_date'
         WHEN raw_p IS NULL OR raw_p = '' OR raw_r IS NULL OR raw_r = '' OR raw_d IS NULL OR raw_d = '' THEN 'no_weights'
         WHEN w_price IS NULL OR w_delay IS NULL OR w_duration IS NULL THEN 'bad_weights'
         WHEN origin IS NULL OR origin = '' OR destination IS NULL OR destination = '' THEN 'no_airports'
         WHEN origin = destination THEN 'same_airports'
         WHEN departure_date < CAST(submitted_at AS DATE) THEN 'past_date' END AS reason
  FROM checked),
valid AS (SELECT * FROM reasoned WHERE reason IS NULL)"""

CURRENT_BODIES = """
current_bodies AS (
  SELECT file_path, split_part(file_path, '/', 1) AS endpoint,
         CAST(try_strptime(split_part(file_path, '/', 2), '%Y%m%d') AS DATE) AS file_date,
         substr(split_part(file_path, '/', 3), 1, 3) AS origin,
         substr(split_part(file_path, '/', 3), 4, 3) AS destination, fetched_at,
         (error IS NOT NULL OR connections IS NULL) AS is_error,
         CASE WHEN NOT (error IS NOT NULL OR connections IS NULL) THEN len(connections) END AS n_connections,
         connections
  FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC) AS rn
        FROM connection_responses) WHERE rn = 1)"""

RESPONSES = VALID_REQUESTS + "," + CURRENT_BODIES + """,
needed AS (
  SELECT request_id, origin, destination, departure_date AS travel_date, e.endpoint,
         departure_date + e.shift AS file_date,
         e.endpoint || '/' || strftime(departure_date + e.shift, '%Y%m%d') || '/' || origin || destination || '.json' AS file_path
  FROM valid, (VALUES ('firstflightout', 0), ('firstflightin', 1)) AS e(endpoint, shift)),
responses AS (
  SELECT n.request_id, n.endpoint, n.file_path, n.file_date AS response_date, n.travel_date,
         n.origin || n.destination AS route, b.connections
  FROM needed n JOIN current_bodies b ON b.file_path = n.file_path AND NOT b.is_error),
connections AS (
  SELECT request_id, endpoint, travel_date,
         route || '_' || strftime(response_date, '%Y%m%d') || '_' || CAST(n AS VARCHAR) AS connection_id,
         len(c.scheduledFlight) AS n_legs, len(c.scheduledFlight) = 1 AS direct,
         c.scheduledFlight[1].departureTime AS first_departure,
         c.scheduledFlight[1].arrivalAirportFsCode AS first_arrival_airport, c.scheduledFlight AS legs
  FROM (SELECT *, unnest(connections) AS c, generate_subscripts(connections, 1) AS n FROM responses)),
day_filtered AS (
  SELECT * FROM connections WHERE NOT (endpoint = 'firstflightin' AND coalesce(
     direct OR TRY_CAST(substr(first_departure, 1, 10) AS DATE) IN (travel_date - 1, travel_date + 1), false))),
universe AS (
  SELECT DISTINCT regexp_extract(trim(label), '^(.*)\\(([^()]*)\\)[^()]*$', 2) AS code FROM airports
  WHERE regexp_matches(trim(label), '^(.*)\\(([^()]*)\\)[^()]*$')),
kept AS (SELECT * FROM day_filtered WHERE first_arrival_airport IN (SELECT code FROM universe))"""

VARIANTS = RESPONSES + """,
leg_rows AS (
  SELECT request_id, connection_id, direct, leg_no, lg
  FROM (SELECT *, unnest(legs) AS lg, generate_subscripts(legs, 1) AS leg_no FROM kept
        WHERE n_legs BETWEEN 1 AND 2)),
variant_rows AS (
  SELECT request_id, connection_id, leg_no, 0 AS variant_no, lg.carrierFsCode AS carrier,
         lg.flightNumber AS flight_number, lg.departureAirportFsCode AS departure_airport,
         lg.arrivalAirportFsCode AS arrival_airport, lg.departureTime AS departure_time,
         lg.arrivalTime AS arrival_time FROM leg_rows
  UNION ALL
  SELECT request_id, connection_id, leg_no, k AS variant_no,
         coalesce(cs.carrierFsCode, lg.carrierFsCode), cs.flightNumber,
         lg.departureAirportFsCode, lg.arrivalAirportFsCode, lg.departureTime, lg.arrivalTime
  FROM (SELECT *, unnest(lg.codeshares) AS cs, generate_subscripts(lg.codeshares, 1) AS k
        FROM leg_rows)
  WHERE NOT (upper(coalesce(cs.carrierFsCode, lg.carrierFsCode)) IS NOT DISTINCT FROM upper(lg.carrierFsCode)
             AND cs.flightNumber IS NOT DISTINCT FROM lg.flightNumber)),
itins AS (
  SELECT a.request_id, a.connection_id, a.variant_no AS variant_1, b.variant_no AS variant_2,
         k.direct, a.carrier AS carrier_1, a.flight_number AS number_1,
         a.departure_time AS departure_1, a.arrival_time AS arrival_1,
         b.carrier AS carrier_2, b.flight_number AS number_2,
         b.departure_time AS departure_2, b.arrival_time AS arrival_2,
         a.departure_airport AS dep_airport_1, a.arrival_airport AS arr_airport_1,
         b.departure_airport AS dep_airport_2, b.arrival_airport AS arr_airport_2
  FROM variant_rows a JOIN kept k ON k.request_id = a.request_id AND k.connection_id = a.connection_id
  LEFT JOIN variant_rows b ON b.request_id = a.request_id AND b.connection_id = a.connection_id
   AND b.leg_no = 2
  WHERE a.leg_no = 1)"""

OFFERS = """
timed AS (SELECT * FROM fare_offers
          WHERE coalesce(dep_time_1, arr_time_1, dep_time_2, arr_time_2) IS NOT NULL),
airline_codes AS (
  SELECT name, iata AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY entry_no DESC) AS rn
    FROM airlines WHERE name IS NOT NULL) WHERE rn = 1),
flight_labels AS (
  SELECT request_id, offer_no, i, label,
         array_to_string(regexp_extract_all(label, '[A-Za-z\\x{00C0}-\\x{00FF}]+'), ' ') AS name,
         regexp_extract(label, '[0-9]+') AS number
  FROM (SELECT request_id, offer_no, unnest(flights) AS label,
               generate_subscripts(flights, 1) AS i FROM timed)),
resolved_labels AS (
  SELECT l.request_id, l.offer_no,
         list(coalesce(c.code, 'XXX') || ' ' || l.number ORDER BY l.i) AS flights
  FROM flight_labels l LEFT JOIN airline_codes c ON c.name = l.name
  GROUP BY l.request_id, l.offer_no),
resolved AS (
  SELECT t.* EXCLUDE (flights, codeshares), coalesce(r.flights, []) AS flights,
         list_transform(t.codeshares, lambda x: trim(x)) AS codeshares
  FROM timed t LEFT JOIN resolved_labels r USING (request_id, offer_no)),
items AS (
  SELECT *, flights || codeshares AS it FROM resolved),
variants AS (
  SELECT request_id, offer_no, 0 AS variant_no, flights[1] AS label_1, flights[2] AS label_2,
         duration, price, link, dep_time_1, arr_time_1, dep_time_2, arr_time_2
  FROM items WHERE len(codeshares) = 0 OR (len(flights) = 1 AND len(codeshares) = 1)
  UNION ALL
  SELECT request_id, offer_no,
         row_number() OVER (PARTITION BY request_id, offer_no ORDER BY i, j) - 1,
         it[i], it[j], duration, price, link, dep_time_1, arr_time_1, dep_time_2, arr_time_2
  FROM items, range(1, len(it) + 1) AS a(i), range(1, len(it) + 1) AS b(j)
  WHERE NOT (len(codeshares) = 0 OR (len(flights) = 1 AND len(codeshares) = 1)) AND i <> j),
normalized AS (
  SELECT request_id, offer_no, variant_no,
         split_part(label_1, ' ', 1) AS code_1,
         CASE WHEN regexp_full_match(string_split(label_1, ' ')[2], '[+-]?[0-9]+')
              THEN TRY_CAST(string_split(label_1, ' ')[2] AS INTEGER) END AS number_1,
         CASE WHEN label_2 IS NOT NULL THEN split_part(label_2, ' ', 1) END AS code_2,
         CASE WHEN regexp_full_match(string_split(label_2, ' ')[2], '[+-]?[0-9]+')
              THEN TRY_CAST(string_split(label_2, ' ')[2] AS INTEGER) END AS number_2,
         CASE WHEN regexp_full_match(dep_time_1, '[0-9]:[0-9][0-9]') THEN '0' || dep_time_1 ELSE dep_time_1 END AS dep_1,
         CASE WHEN regexp_full_match(arr_time_1, '[0-9]:[0-9][0-9]') THEN '0' || arr_time_1 ELSE arr_time_1 END AS arr_1,
         CASE WHEN regexp_full_match(dep_time_2, '[0-9]:[0-9][0-9]') THEN '0' || dep_time_2 ELSE dep_time_2 END AS dep_2,
         CASE WHEN regexp_full_match(arr_time_2, '[0-9]:[0-9][0-9]') THEN '0' || arr_time_2 ELSE arr_time_2 END AS arr_2,
         CASE WHEN duration IS NOT NULL THEN
           60 * coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+)\\s*h', 1), '') AS INTEGER), 0)
           + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\\d+)\\s*m', 1), '') AS INTEGER), 0) END AS duration_min,
         TRY_CAST(trim(price) AS DECIMAL(12, 2)) AS price, link
  FROM variants)"""


def _clock(text: str) -> str:
    return f"strftime(try_strptime(substr({text}, 1, 19), '%Y-%m-%dT%H:%M:%S'), '%H:%M')"


MATCHES = "WITH " + VARIANTS + "," + OFFERS + f""",
itin_pass AS (
  SELECT *, {_clock('departure_1')} AS c_d1, {_clock('arrival_1')} AS c_a1,
         {_clock('departure_2')} AS c_d2, {_clock('arrival_2')} AS c_a2,
         CASE WHEN regexp_full_match(number_1, '[+-]?[0-9]+') THEN TRY_CAST(number_1 AS INTEGER) END AS i1,
         CASE WHEN regexp_full_match(number_2, '[+-]?[0-9]+') THEN TRY_CAST(number_2 AS INTEGER) END AS i2
  FROM itins),
classed AS (
  SELECT *, CASE WHEN NOT coalesce(direct, false) AND i1 IS NOT NULL AND i2 IS NOT NULL THEN 1
                 WHEN NOT coalesce(direct, false) THEN 2
                 WHEN i1 IS NOT NULL THEN 3 ELSE 4 END AS pass FROM itin_pass),
pairs AS (
  SELECT c.request_id, c.connection_id, c.variant_1, c.variant_2, o.offer_no,
         o.variant_no AS offer_variant_no, c.pass, o.number_1, o.number_2, o.price,
         o.duration_min, o.link
  FROM classed c JOIN normalized o ON o.request_id = c.request_id
   AND c.carrier_1 IS NOT DISTINCT FROM o.code_1 AND c.carrier_2 IS NOT DISTINCT FROM o.code_2
   AND c.c_d1 IS NOT DISTINCT FROM o.dep_1 AND c.c_a1 IS NOT DISTINCT FROM o.arr_1
   AND c.c_d2 IS NOT DISTINCT FROM o.dep_2 AND c.c_a2 IS NOT DISTINCT FROM o.arr_2
   AND ((c.pass = 1 AND c.i1 = o.number_1 AND c.i2 = o.number_2) OR c.pass = 2
        OR (c.pass = 3 AND c.i1 IS NOT DISTINCT FROM o.number_1 AND c.i2 IS NOT DISTINCT FROM o.number_2)
        OR (c.pass = 4 AND c.i2 IS NOT DISTINCT FROM o.number_2))),
p1 AS (SELECT * FROM pairs WHERE pass = 1),
p2 AS (SELECT * FROM pairs WHERE pass = 2 AND (request_id, offer_no, offer_variant_no) NOT IN
        (SELECT request_id, offer_no, offer_variant_no FROM p1)),
p3 AS (SELECT * FROM pairs WHERE pass = 3 AND (request_id, offer_no, offer_variant_no) NOT IN
        (SELECT request_id, offer_no, offer_variant_no FROM p1 UNION ALL
         SELECT request_id, offer_no, offer_variant_no FROM p2)),
p4 AS (SELECT * FROM pairs WHERE pass = 4 AND (request_id, offer_no, offer_variant_no) NOT IN
        (SELECT request_id, offer_no, offer_variant_no FROM p1 UNION ALL
         SELECT request_id, offer_no, offer_variant_no FROM p2 UNION ALL
         SELECT request_id, offer_no, offer_variant_no FROM p3)),
matched AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3
            UNION ALL SELECT * FROM p4)"""

DEDUPED = MATCHES + """,
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, link ORDER BY
      CASE pass WHEN 4 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END, offer_no,
      offer_variant_no, connection_id, variant_1, variant_2 NULLS FIRST) AS rn
    FROM matched) WHERE rn = 1)"""

RANKED = DEDUPED + "," + STORED_RATINGS + """,
legs AS (
  SELECT d.request_id, d.link, 1 AS leg_no, i.dep_airport_1 AS departure_airport,
         i.arr_airport_1 AS arrival_airport, i.carrier_1 AS carrier,
         CAST(d.number_1 AS VARCHAR) AS flight_number, i.departure_1 AS departure_local,
         i.arrival_1 AS arrival_local, d.price, d.duration_min
  FROM deduped d JOIN itins i ON i.request_id = d.request_id AND i.connection_id = d.connection_id
   AND i.variant_1 = d.variant_1 AND i.variant_2 IS NOT DISTINCT FROM d.variant_2
  UNION ALL
  SELECT d.request_id, d.link, 2, i.dep_airport_2, i.arr_airport_2, i.carrier_2,
         CAST(d.number_2 AS VARCHAR), i.departure_2, i.arrival_2, d.price, d.duration_min
  FROM deduped d JOIN itins i ON i.request_id = d.request_id AND i.connection_id = d.connection_id
   AND i.variant_1 = d.variant_1 AND i.variant_2 IS NOT DISTINCT FROM d.variant_2
  WHERE NOT coalesce(i.direct, false)),
scored_legs AS (
  SELECT l.*, CASE WHEN r.delay_mean >= 15 THEN 1.0 WHEN r.delay_mean < 15 THEN 0.0 END AS prediction
  FROM legs l LEFT JOIN stored_ratings r ON r.departure_airport = l.departure_airport
   AND r.arrival_airport = l.arrival_airport AND r.carrier = l.carrier
   AND r.flight_number = l.flight_number),
totals AS (
  SELECT request_id, link, count(*) AS n_legs, CAST(15 * sum(prediction) AS INTEGER) AS predicted_delay,
         any_value(price) AS price, any_value(duration_min) AS duration_min
  FROM scored_legs GROUP BY request_id, link HAVING count(*) = count(prediction)),
centred AS (
  SELECT t.*, v.w_price, v.w_delay, v.w_duration,
         CASE WHEN t.price IS NOT NULL THEN CAST(t.price AS DOUBLE) END AS xp,
         CASE WHEN t.price IS NOT NULL THEN CAST(t.predicted_delay AS DOUBLE) END AS xr,
         CASE WHEN t.price IS NOT NULL THEN CAST(t.duration_min AS DOUBLE) END AS xd
  FROM totals t LEFT JOIN valid v ON v.request_id = t.request_id),
scored AS (
  SELECT *, CASE WHEN 1 + w_price + w_delay + w_duration <> 0 AND price IS NOT NULL THEN
      (w_price * (xp - avg(xp) OVER w) + w_delay * (xr - avg(xr) OVER w)
       + w_duration * (xd - avg(xd) OVER w)) / (1 + w_price + w_delay + w_duration) END AS score
  FROM centred WINDOW w AS (PARTITION BY request_id)),
ranked AS (
  SELECT request_id, link, CASE WHEN price IS NULL THEN 1000.0 ELSE score END AS score,
         row_number() OVER (PARTITION BY request_id ORDER BY price IS NULL, score NULLS LAST,
                            link NULLS FIRST) AS rank
  FROM scored)"""

ORACLES: dict[str, str] = {
    "drop_empty_payloads": """
SELECT 'route_status' AS source, fetch_id, len(flightStatuses) AS n_elements FROM route_status WHERE len(flightStatuses) > 0
UNION ALL SELECT 'route_ratings', fetch_id, len(ratings) FROM route_ratings WHERE len(ratings) > 0
UNION ALL SELECT 'forecasts', fetch_id, len(list) FROM forecasts WHERE len(list) > 0""",
    "routes_without_flights": f"""
SELECT fetch_id, {_code('request.departureAirport.fsCode')} AS departure_airport,
       {_code('request.arrivalAirport.fsCode')} AS arrival_airport,
       TRY_CAST(request.date.interpreted AS DATE) AS flight_date,
       request.hourOfDay.interpreted AS hour_of_day
FROM route_status WHERE coalesce(len(flightStatuses), 0) = 0""",
    "add_natural_keys": f"""
SELECT 'route_status' AS source, fetch_id, {STATUS_ID} AS natural_id FROM route_status
UNION ALL SELECT 'route_ratings', fetch_id, {_code('request.departureAirport.fsCode')} || '-' ||
  {_code('request.arrivalAirport.fsCode')} || '-' || {_ts_parts('fetched_at')} FROM route_ratings
UNION ALL SELECT 'forecasts', fetch_id, {_code('airport')} || '-' || {_ts_parts('fetched_at')} FROM forecasts""",
    "ingest_route_status": "WITH " + STORED_STATUS + """
SELECT status_id, departure_airport, arrival_airport, flight_date, hour_of_day, num_hours,
       fetch_id, fetched_at, n_flights FROM stored_status""",
    "flatten_flights": "WITH " + FLIGHTS + "\nSELECT * FROM flights",
    "ingest_route_ratings": "WITH " + STORED_RATINGS + "\nSELECT * FROM stored_ratings",
    "latest_ratings": "WITH " + _ratings("fetched_at DESC, fetch_id DESC, pos") +
                      "\nSELECT * FROM stored_ratings",
    "ingest_forecasts": "WITH " + STORED_FORECASTS + """
SELECT forecast_id, airport, fetch_id, n_slots, dt_0, dt_1, dt_0_utc, dt_1_utc FROM stored_forecasts""",
    "localize_forecasts": "WITH " + STORED_FORECASTS + """
SELECT forecast_id, airport, slot_no, dt, dt_local, dt_0, dt_1, dt_0_utc, dt_1_utc, temp, humidity,
       pressure, condition, wind_speed, wind_deg FROM forecast_slots""",
    "weather_at_departure": WEATHER_AT_DEPARTURE,
    "attach_ratings": "WITH " + FLIGHTS + "," + STORED_RATINGS + f"""
SELECT f.status_id, f.flight_id, r.rating_id, {', '.join('r.' + b for _, b in RATING_MEASURES)}
FROM flights f LEFT JOIN stored_ratings r ON r.departure_airport = f.departure_airport
 AND r.arrival_airport = f.arrival_airport AND r.carrier = f.carrier
 AND r.flight_number = f.flight_number""",
    "build_training_table": "WITH " + TRAINING_TABLE_CTE + "\nSELECT * FROM training",
    "rating_rule_baseline": "WITH " + TRAINING_TABLE_CTE + """
SELECT status_id, flight_id, CASE WHEN departure_gate_delay >= 15 THEN 1.0 ELSE 0.0 END AS label,
       CASE WHEN delay_mean >= 15 THEN 1.0 WHEN delay_mean < 15 THEN 0.0 END AS prediction
FROM training""",
    "confusion_matrix": "WITH " + TRAINING_TABLE_CTE + """
SELECT CASE WHEN departure_gate_delay >= 15 THEN 1.0 ELSE 0.0 END AS label,
       CASE WHEN delay_mean >= 15 THEN 1.0 ELSE 0.0 END AS prediction, count(*) AS n
FROM training WHERE delay_mean IS NOT NULL GROUP BY ALL""",
    "evaluate_rating_rule": "WITH " + TRAINING_TABLE_CTE + """,
s AS (SELECT CASE WHEN departure_gate_delay >= 15 THEN 1.0 ELSE 0.0 END AS label,
             CASE WHEN delay_mean >= 15 THEN 1.0 ELSE 0.0 END AS prediction
      FROM training WHERE delay_mean IS NOT NULL)
SELECT count(*) AS n, 100.0 * count(*) FILTER (WHERE label = prediction) / nullif(count(*), 0) AS accuracy,
       100.0 * count(*) FILTER (WHERE label = 0 AND prediction = 0) / nullif(count(*) FILTER (WHERE label = 0), 0) AS recall_0,
       100.0 * count(*) FILTER (WHERE label = 1 AND prediction = 1) / nullif(count(*) FILTER (WHERE label = 1), 0) AS recall_1
FROM s""",
    "route_punctuality": "WITH " + TRAINING_TABLE_CTE + """
SELECT departure_airport, arrival_airport, carrier, count(*) AS n_flights,
       100.0 * count(*) FILTER (WHERE departure_gate_delay >= 15) / count(*) AS late_share,
       avg(departure_gate_delay) AS mean_gate_delay, count(delay_mean) AS n_rated,
       avg(delay_mean) AS rated_delay_mean
FROM training GROUP BY ALL""",
    "validate_requests": "WITH " + VALID_REQUESTS + """
SELECT request_id, origin, destination, departure_date, w_price, w_delay, w_duration, reason,
       reason IS NULL AS valid FROM reasoned""",
    "latest_connection_responses": "WITH " + CURRENT_BODIES + """
SELECT file_path, endpoint, file_date, origin, destination, fetched_at, is_error, n_connections
FROM current_bodies""",
    "two_day_responses": "WITH " + RESPONSES + """
SELECT request_id, endpoint, file_path, response_date, travel_date FROM responses""",
    "explode_connections": "WITH " + RESPONSES + """
SELECT request_id, endpoint, connection_id, n_legs, direct, first_departure, first_arrival_airport
FROM connections""",
    "filter_departure_day": "WITH " + RESPONSES + """
SELECT request_id, endpoint, connection_id, n_legs, direct, first_departure, first_arrival_airport
FROM day_filtered""",
    "filter_known_airports": "WITH " + RESPONSES + """
SELECT request_id, endpoint, connection_id, n_legs, direct, first_departure, first_arrival_airport
FROM kept""",
    "expand_leg_codeshares": "WITH " + VARIANTS + "\nSELECT * FROM variant_rows",
    "combine_legs": "WITH " + VARIANTS + "\nSELECT * FROM itins",
    "filter_timed_offers": "SELECT * FROM fare_offers WHERE coalesce(dep_time_1, arr_time_1, dep_time_2, arr_time_2) IS NOT NULL",
    "resolve_airline_codes": "WITH " + OFFERS + "\nSELECT request_id, offer_no, flights, codeshares FROM resolved",
    "permute_offer_codeshares": "WITH " + OFFERS + "\nSELECT request_id, offer_no, variant_no, label_1, label_2 FROM variants",
    "normalize_offers": "WITH " + OFFERS + "\nSELECT * FROM normalized",
    "match_offers": MATCHES + "\nSELECT * FROM matched",
    "dedupe_by_link": DEDUPED + """
SELECT request_id, link, connection_id, variant_1, variant_2, offer_no, offer_variant_no, pass,
       number_1, number_2, price, duration_min FROM deduped""",
    "itinerary_legs": RANKED + """
SELECT request_id, link, leg_no, departure_airport, arrival_airport, carrier, flight_number,
       departure_local, arrival_local FROM legs""",
    "total_predicted_delay": RANKED + "\nSELECT request_id, link, n_legs, predicted_delay FROM totals",
    "request_statistics": RANKED + """
SELECT request_id, count(*) AS n_priced, avg(xp) AS price_mean, stddev_samp(xp) AS price_std,
       avg(xd) AS duration_mean, stddev_samp(xd) AS duration_std, avg(xr) AS delay_mean,
       stddev_samp(xr) AS delay_std
FROM centred WHERE price IS NOT NULL GROUP BY request_id""",
    "weighted_score": RANKED + """
SELECT request_id, link, price, duration_min, predicted_delay, score FROM scored""",
    "rank_itineraries": RANKED + "\nSELECT * FROM ranked",
    "flatten_schedules": "WITH " + CURRENT_BODIES + """,
conns AS (SELECT file_path, unnest(connections) AS c, generate_subscripts(connections, 1) AS connection_no
          FROM current_bodies),
legs AS (SELECT file_path, connection_no, unnest(c.scheduledFlight) AS lg,
                generate_subscripts(c.scheduledFlight, 1) AS leg_no FROM conns)
SELECT file_path, connection_no, leg_no, 0 AS codeshare_no, lg.carrierFsCode AS carrier,
       lg.flightNumber AS flight_number, lg.departureAirportFsCode AS departure_airport,
       lg.arrivalAirportFsCode AS arrival_airport, lg.departureTime AS departure_time,
       lg.arrivalTime AS arrival_time FROM legs
UNION ALL
SELECT file_path, connection_no, leg_no, k, cs.carrierFsCode, lg.flightNumber,
       lg.departureAirportFsCode, lg.arrivalAirportFsCode, lg.departureTime, lg.arrivalTime
FROM (SELECT *, unnest(lg.codeshares) AS cs, generate_subscripts(lg.codeshares, 1) AS k FROM legs)""",
    "weather_available": "WITH " + VALID_REQUESTS + "," + STORED_FORECASTS + """
SELECT v.request_id, v.origin, v.departure_date,
       coalesce(max(s.dt_1) >= date_diff('second', DATE '1970-01-01', v.departure_date) + 22 * 3600 + 1800,
                false) AS weather_available
FROM valid v LEFT JOIN stored_forecasts s ON s.airport = v.origin
GROUP BY v.request_id, v.origin, v.departure_date""",
    "class_counts": "WITH " + TRAINING_TABLE_CTE + """,
clean AS (
  SELECT CASE WHEN departure_gate_delay >= 15 THEN 1.0 ELSE 0.0 END AS label FROM training
  WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND carrier IS NOT NULL
    AND designator IS NOT NULL AND departure_local IS NOT NULL AND arrival_local IS NOT NULL
    AND departure_gate_delay IS NOT NULL AND delay_mean IS NOT NULL
    AND all_punctual_cumulative IS NOT NULL AND all_punctual_stars IS NOT NULL
    AND all_delay_cumulative IS NOT NULL AND all_delay_stars IS NOT NULL),
counts AS (SELECT label, count(*) AS n FROM clean GROUP BY label)
SELECT label, n, row_number() OVER (ORDER BY n, label) = 1 AS is_minority FROM counts""",
    "airport_universe": """
SELECT trim(label) AS label, trim(regexp_extract(trim(label), '^(.*)\\(([^()]*)\\)[^()]*$', 1)) AS city,
       regexp_extract(trim(label), '^(.*)\\(([^()]*)\\)[^()]*$', 2) AS code
FROM airports WHERE regexp_matches(trim(label), '^(.*)\\(([^()]*)\\)[^()]*$')""",
}
