"""The extract queries in DuckDB SQL, run against views named after the source tables.

The ``WINDOWED_`` variants also include ``window_start`` to distinguish rows from different batches when
``airports`` has one row per airport and batch.
"""

_IN_WINDOW = "BETWEEN a.start_time AND a.end_time"
_WITH_LOOKBACK = "BETWEEN a.start_time - INTERVAL 12 HOURS AND a.end_time"
_WINDOW = "a.airport_icao, a.start_time AS window_start"
_INBOUND_MESSAGES = "airports a JOIN flight_messages m ON m.arrival_aerodrome_icao_name = a.airport_icao"
_IS_INBOUND = """EXISTS (
    SELECT 1 FROM flight_summaries s WHERE s.gufi = m.gufi AND s.arrival_aerodrome_icao_name = a.airport_icao
)"""
_IS_TRACKED = "m.gufi IS NOT NULL AND m.position_latitude IS NOT NULL AND m.last_update_source IN ('TFM', 'TMA')"

WINDOWED_METERING_FEED = f"""
SELECT {_WINDOW}, m.* EXCLUDE (sync_message)
FROM airports a JOIN metering_messages m ON m.ts {_WITH_LOOKBACK}
WHERE m.sync_message = false AND {_IS_INBOUND}
"""

WINDOWED_TRACK_FEED = f"""
SELECT {_WINDOW}, m.* FROM airports a JOIN track_messages m ON m.ts {_WITH_LOOKBACK} WHERE {_IS_INBOUND}
"""

WINDOWED_FLOW_ESTIMATES = f"""
SELECT {_WINDOW}, m.record_id, m.gufi, m.ts, m.arrival_runway_estimated_time AS tfms_eta
FROM {_INBOUND_MESSAGES}
WHERE m.ts {_WITH_LOOKBACK} AND m.last_update_source = 'TFM' AND tfms_eta IS NOT NULL
"""

WINDOWED_FLIGHT_SUMMARY = f"""
SELECT {_WINDOW}, record_id, gufi, aircraft_engine_class, aircraft_type, major_carrier, carrier,
    flight_type, international,
    coalesce(arrival_stand_actual, arrival_stand_user, arrival_stand_airline) AS arrival_stand_actual,
    coalesce(arrival_stand_actual_time, arrival_stand_airline_time) AS arrival_stand_actual_time,
    arrival_stand_initial_time, arrival_movement_area_actual_time,
    coalesce(*COLUMNS('^arrival_runway_(actual|user|assigned|airline)$')) AS arrival_runway_actual,
    arrival_runway_actual_time, arrival_runway_scheduled_time,
    coalesce(departure_stand_actual_time, departure_stand_airline_time) AS departure_stand_actual_time,
    departure_stand_initial_time, departure_movement_area_actual_time,
    coalesce(*COLUMNS('^departure_runway_(actual|user|assigned|airline)$')) AS departure_runway_actual,
    departure_runway_actual_time, departure_runway_scheduled_time,
    estimated_departure_clearance_time, departure_runway_metered_time_value,
    (took_off - epoch_us(departure_runway_scheduled_time)) / 1e6 AS actual_departure_runway_delay_vs_schedule,
    (took_off - epoch_us(estimated_departure_clearance_time)) / 1e6 AS actual_departure_runway_edct_compliance,
    (took_off - epoch_us(departure_runway_metered_time_value)) / 1e6 AS actual_departure_runway_apreq_compliance
FROM airports a
JOIN (SELECT *, epoch_us(departure_runway_actual_time) AS took_off FROM flight_summaries) s
    ON s.arrival_aerodrome_icao_name = a.airport_icao AND s.arrival_runway_actual_time {_IN_WINDOW}
WHERE s.cancelled IS NULL AND NOT coalesce(s.sensitive_data, false)
"""

WINDOWED_FIRST_TRACKED = f"""
SELECT {_WINDOW}, m.gufi, min(m.ts) AS time_first_tracked
FROM {_INBOUND_MESSAGES}
WHERE m.ts {_WITH_LOOKBACK} AND {_IS_TRACKED}
GROUP BY ALL
"""

WINDOWED_SURVEILLANCE_LANDINGS = f"""
SELECT {_WINDOW}, l.record_id, l.gufi, l.arrival_runway_actual_time, l.arrival_runway_actual,
    l.distance_from_runway, l.points_on_runway
FROM airports a JOIN runway_landings l ON l.arrival_aerodrome_iata_name = a.airport_iata
WHERE l.arrival_runway_actual_time {_IN_WINDOW} AND l.points_on_runway = a.surface_surveillance_available
"""

WINDOWED_LANDING_POSITION = f"""
SELECT {_WINDOW}, m.gufi, m.ts, m.arrival_runway_actual_time,
    p.* EXCLUDE (record_id, gufi, ts, last_update_source), p.last_update_source AS position_source
FROM {_INBOUND_MESSAGES} JOIN position_reports p ON p.gufi = m.gufi
WHERE m.last_update_source = 'SMES' AND m.ts {_IN_WINDOW} AND p.ts {_IN_WINDOW}
    AND p.position_latitude IS NOT NULL AND p.position_longitude IS NOT NULL
    AND abs(epoch_us(p.position_timestamp) - epoch_us(m.arrival_runway_actual_time)) < 10000000
QUALIFY row_number() OVER (
    PARTITION BY a.airport_icao, a.start_time, m.gufi
    ORDER BY abs(epoch_us(p.position_timestamp) - epoch_us(m.arrival_runway_actual_time)),
        p.last_update_source NULLS LAST, p.record_id, m.record_id
) = 1
"""

METERING_FEED = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_METERING_FEED})"
TRACK_FEED = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_TRACK_FEED})"
FLOW_ESTIMATES = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_FLOW_ESTIMATES})"
FLIGHT_SUMMARY = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_FLIGHT_SUMMARY})"
FIRST_TRACKED = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_FIRST_TRACKED})"
SURVEILLANCE_LANDINGS = (
    f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_SURVEILLANCE_LANDINGS})"
)
LANDING_POSITION = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_LANDING_POSITION})"

FIRST_SCHEDULE = f"""
WITH sent AS (SELECT a.airport_icao, m.* FROM {_INBOUND_MESSAGES} WHERE m.gufi IS NOT NULL AND m.ts {_IN_WINDOW})
SELECT airport_icao, gufi,
    min(ts) FILTER (departure_stand_airline_time > ts) AS departure_stand_scheduled_time_timestamp,
    first(departure_stand_airline_time ORDER BY ts, record_id) FILTER (departure_stand_airline_time > ts)
        AS departure_stand_scheduled_time,
    min(ts) FILTER (arrival_stand_airline_time > ts) AS arrival_stand_scheduled_time_timestamp,
    first(arrival_stand_airline_time ORDER BY ts, record_id) FILTER (arrival_stand_airline_time > ts)
        AS arrival_stand_scheduled_time
FROM sent
GROUP BY airport_icao, gufi
HAVING departure_stand_scheduled_time IS NOT NULL OR arrival_stand_scheduled_time IS NOT NULL
"""

ROUTE_HISTORY = f"""
SELECT a.airport_icao, m.gufi,
    row_number() OVER (PARTITION BY a.airport_icao, m.gufi ORDER BY m.ts, m.record_id) AS message_no,
    m.record_id, m.ts, m.route_text, m.fix_list_values
FROM {_INBOUND_MESSAGES}
WHERE m.ts {_IN_WINDOW} AND m.route_text IS NOT NULL
"""

AIRPORT_CONFIGS = f"""
SELECT a.airport_icao, b.record_id, b.start_time AS ts, b.arrival_runways, b.departure_runways, b.weather_report
FROM airports a JOIN airport_bulletins b ON b.airport_id = a.airport_icao
WHERE b.start_time {_IN_WINDOW}
    AND b.datis_time BETWEEN a.start_time - INTERVAL 1 DAY AND a.end_time + INTERVAL 1 DAY
"""

FIRST_TRACKED_BY_DAY = f"""
WITH chunks AS (SELECT *, unnest(range(start_time, end_time, INTERVAL 1 DAY)) AS chunk_start FROM airports)
SELECT a.airport_icao, a.chunk_start, m.gufi, min(m.ts) AS time_first_tracked, count(*) AS message_count
FROM chunks a JOIN flight_messages m ON m.arrival_aerodrome_icao_name = a.airport_icao
WHERE {_IS_TRACKED} AND m.ts {_WITH_LOOKBACK}
    AND (m.ts >= a.chunk_start OR a.chunk_start = a.start_time)
    AND (m.ts < a.chunk_start + INTERVAL 1 DAY OR a.chunk_start + INTERVAL 1 DAY >= a.end_time)
GROUP BY ALL
"""

# Expand the airports table to one row per batch, replacing the airport's time window with the batch's.
BATCHES = """
SELECT * EXCLUDE (first_day) REPLACE (
        first_day AS start_time,
        least(end_time, first_day + to_days(batch_days)) + to_days(overlap_days) AS end_time
    ),
    CAST(date_diff('day', days.start_time, first_day) // batch_days AS INTEGER) AS batch_no
FROM (SELECT *, unnest(range(start_time, end_time, to_days(batch_days))) AS first_day FROM main.airports) days
"""

MESSAGES_BY_BATCH = f"""
SELECT a.airport_icao, a.batch_no, a.start_time AS batch_start, a.end_time AS batch_end, m.record_id, m.gufi, m.ts
FROM ({BATCHES}) a JOIN flight_messages m ON m.arrival_aerodrome_icao_name = a.airport_icao AND m.ts {_IN_WINDOW}
"""
