SELECT m.record_id, m.gufi, m.ts, m.arrival_meter_fix, m.arrival_runway,
       m.arrival_runway_sta, m.arrival_runway_eta, m.arrival_stream_class
FROM metering_messages m
JOIN (SELECT DISTINCT gufi, arrival_aerodrome_icao_name FROM flight_summaries) s ON s.gufi = m.gufi
WHERE s.arrival_aerodrome_icao_name = :airport
  AND m.ts >= :start_time AND m.ts <= :end_time
  AND NOT m.sync_message
