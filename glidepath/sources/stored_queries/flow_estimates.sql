SELECT m.record_id, m.gufi, m.ts, m.arrival_runway_estimated_time AS tfms_eta
FROM flight_messages m
WHERE m.arrival_aerodrome_icao_name = :airport
  AND m.ts >= :start_time AND m.ts <= :end_time
  AND m.last_update_source = 'TFM'
  AND m.arrival_runway_estimated_time IS NOT NULL
  -- Some databases ignore trailing spaces when they compare text.
  AND LENGTH(m.arrival_aerodrome_icao_name) = LENGTH(:airport) AND LENGTH(m.last_update_source) = 3
