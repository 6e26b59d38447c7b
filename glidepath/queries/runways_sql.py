"""DuckDB SQL equivalents of the runway queries."""

from glidepath.jobs.engineer_sql import (
    FLIGHT_KEY_COLUMNS,
    FLIGHT_TABLE,
    SNAPSHOTS,
    WINDOWED_FLIGHT_TABLE,
    asof_features_sql,
    latest_per_timestamp,
    nan_to_null,
    seconds,
)
from glidepath.queries.extracts_sql import (
    METERING_FEED,
    SURVEILLANCE_LANDINGS,
    TRACK_FEED,
)
from glidepath.spec import LANDING_TIME

RUNWAY_DISAGREEMENT = f"""
SELECT airport_icao, count(*) AS row_count,
    count(*) - count(*) FILTER (predicted_arrival_runway = arrival_runway_tbfm) AS differing_rows,
    count(*) FILTER (predicted_arrival_runway IS NULL OR arrival_runway_tbfm IS NULL) AS missing_rows,
    100 * differing_rows / row_count AS percent_differing
FROM ({SNAPSHOTS}) GROUP BY airport_icao
"""

_HALF_MINUTE_GRID = f"""
SELECT * FROM (
    SELECT {FLIGHT_KEY_COLUMNS}, time_first_tracked,
        unnest(generate_series(date_trunc('minute', time_first_tracked), {LANDING_TIME}, INTERVAL 30 SECONDS)) AS ts
    FROM ({WINDOWED_FLIGHT_TABLE})
) WHERE ts >= time_first_tracked
"""

_ARRIVAL_OFFSET_SECONDS = seconds(
    "own.arrival_runway_best_time", "other.arrival_runway_best_time"
)
_NEIGHBOUR_BINS = ", ".join(
    f"count(*) FILTER ({_ARRIVAL_OFFSET_SECONDS} >= {60 * lower} AND {_ARRIVAL_OFFSET_SECONDS} < {60 * upper}) AS num_arrival_runway_best_time_{name}"
    for name, lower, upper in (
        ("m15_m10", -15, -10),
        ("m10_m5", -10, -5),
        ("m5_m2", -5, -2),
        ("m2_p2", -2, 2),
        ("p2_p5", 2, 5),
        ("p5_p10", 5, 10),
        ("p10_p15", 10, 15),
    )
)

NEIGHBOUR_COUNTS = f"""
WITH due AS (
    SELECT airport_icao, gufi, ts, arrival_runway_tbfm, arrival_runway_best_time FROM ({asof_features_sql(_HALF_MINUTE_GRID)})
    WHERE arrival_runway_tbfm IS NOT NULL AND arrival_runway_best_time IS NOT NULL
)
SELECT own.*, {_NEIGHBOUR_BINS}
FROM due own LEFT JOIN due other ON other.airport_icao = own.airport_icao AND other.ts = own.ts
    AND other.arrival_runway_tbfm = own.arrival_runway_tbfm AND other.gufi <> own.gufi
GROUP BY ALL
"""

RUNWAY_PROBABILITIES = f"""
WITH landed AS (
    SELECT * FROM ({SURVEILLANCE_LANDINGS})
    QUALIFY row_number() OVER (PARTITION BY airport_icao, gufi ORDER BY arrival_runway_actual_time, record_id) = 1
),
counted AS (
    SELECT airport_icao, CAST(floor({seconds("ts", "arrival_runway_actual_time")} / 600) * 600 AS BIGINT) AS bin_lower,
        arrival_runway, arrival_runway_actual, count(*) AS message_count
    FROM ({METERING_FEED}) JOIN landed USING (airport_icao, gufi) JOIN airports USING (airport_icao)
    WHERE ts <= arrival_runway_actual_time
        AND list_contains(known_runways, arrival_runway) AND list_contains(known_runways, arrival_runway_actual)
    GROUP BY ALL
)
SELECT *, message_count / sum(message_count) OVER (PARTITION BY airport_icao, bin_lower, arrival_runway) AS probability
FROM counted
"""

TOUCHDOWN_MEDIANS = f"""
SELECT airport_icao, arrival_runway_actual_via_surveillance AS runway, count(*) AS flight_count,
    median(position_latitude_at_landing) AS median_latitude, median(position_longitude_at_landing) AS median_longitude
FROM ({FLIGHT_TABLE}) JOIN airports USING (airport_icao)
WHERE (test_set_start_time IS NULL OR {LANDING_TIME} < test_set_start_time) AND runway IS NOT NULL
    AND {nan_to_null("position_latitude_at_landing")} IS NOT NULL
    AND {nan_to_null("position_longitude_at_landing")} IS NOT NULL
GROUP BY ALL
"""

RUNWAY_DISTANCES = f"""
WITH tracks AS (
    SELECT *, last_tfm_position_latitude AS latitude, last_tfm_position_longitude AS longitude FROM ({TRACK_FEED})
)
SELECT t.airport_icao, t.record_id, t.gufi, t.ts, m.arrival_runway AS arrival_runway_tbfm,
    CASE WHEN latitude BETWEEN 0 AND 90 AND longitude BETWEEN -180 AND 180 THEN 2 * 6371 * asin(sqrt(
        pow(sin(radians(median_latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(median_latitude))
            * pow(sin(radians(median_longitude - longitude) / 2), 2)
    )) END AS distance_km
FROM tracks t
ASOF LEFT JOIN {latest_per_timestamp(METERING_FEED, "airport_icao, gufi")} m USING (airport_icao, gufi, ts)
LEFT JOIN ({TOUCHDOWN_MEDIANS}) p ON p.airport_icao = t.airport_icao AND p.runway = m.arrival_runway
"""
