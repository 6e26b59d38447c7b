"""Explicit schemas. Types are never inferred, because runways, stands and aircraft types look numeric.

All timestamps are timezone-naive and represent UTC. ``gufi`` is the flight ID, ``ts`` is the time
a message was sent, and ``record_id`` is a row's position in its table's load order.
"""

MESSAGE_FEEDS = (
    "flight_messages",
    "position_reports",
    "metering_messages",
    "track_messages",
)
FACT_TABLES = (*MESSAGE_FEEDS, "flight_summaries", "runway_landings", "runway_features")

# The timestamp column used to filter each table to a run's time window.
TIME_COLUMNS = {
    **dict.fromkeys(MESSAGE_FEEDS, "ts"),
    "flight_summaries": "arrival_runway_actual_time",
    "runway_landings": "arrival_runway_actual_time",
    "airport_bulletins": "start_time",
}

SOURCE_SCHEMAS = {
    "flight_messages": """
        record_id bigint, gufi string, ts timestamp_ntz,
        arrival_aerodrome_icao_name string, last_update_source string, position_latitude double,
        arrival_runway_estimated_time timestamp_ntz, arrival_runway_actual_time timestamp_ntz,
        arrival_stand_airline_time timestamp_ntz, departure_stand_airline_time timestamp_ntz,
        route_text string, fix_list_values string
    """,
    "flight_summaries": """
        record_id bigint, gufi string, arrival_aerodrome_icao_name string,
        aircraft_engine_class string, aircraft_type string, major_carrier string, carrier string,
        flight_type string, international boolean, cancelled string, sensitive_data boolean,
        arrival_stand_actual string, arrival_stand_user string, arrival_stand_airline string,
        arrival_runway_actual string, arrival_runway_user string,
        arrival_runway_assigned string, arrival_runway_airline string,
        departure_runway_actual string, departure_runway_user string,
        departure_runway_assigned string, departure_runway_airline string,
        arrival_stand_actual_time timestamp_ntz, arrival_stand_airline_time timestamp_ntz,
        arrival_stand_initial_time timestamp_ntz,
        departure_stand_actual_time timestamp_ntz, departure_stand_airline_time timestamp_ntz,
        departure_stand_initial_time timestamp_ntz,
        arrival_movement_area_actual_time timestamp_ntz,
        departure_movement_area_actual_time timestamp_ntz,
        arrival_runway_actual_time timestamp_ntz, arrival_runway_scheduled_time timestamp_ntz,
        departure_runway_actual_time timestamp_ntz, departure_runway_scheduled_time timestamp_ntz,
        estimated_departure_clearance_time timestamp_ntz,
        departure_runway_metered_time_value timestamp_ntz
    """,
    "position_reports": """
        record_id bigint, gufi string, ts timestamp_ntz, last_update_source string,
        position_timestamp timestamp_ntz, position_altitude double, position_latitude double,
        position_longitude double, position_speed double, position_heading double
    """,
    "metering_messages": """
        record_id bigint, gufi string, ts timestamp_ntz,
        arrival_meter_fix string, arrival_runway string,
        arrival_runway_sta timestamp_ntz, arrival_runway_eta timestamp_ntz,
        arrival_stream_class string, sync_message boolean
    """,
    "track_messages": """
        record_id bigint, gufi string, ts timestamp_ntz, last_tfm_position_timestamp timestamp_ntz,
        last_tfm_position_altitude double, last_tfm_position_heading double,
        last_tfm_position_latitude double, last_tfm_position_longitude double,
        last_tfm_position_speed double
    """,
    "runway_landings": """
        record_id bigint, gufi string, arrival_aerodrome_iata_name string,
        arrival_runway_actual string, arrival_runway_actual_time timestamp_ntz,
        distance_from_runway double, points_on_runway boolean
    """,
    "runway_features": """
        record_id bigint, airport_icao string, gufi string, lookahead double,
        airport_configuration string, arrival_meter_fix string, arrival_runway_actual string
    """,
    "airports": """
        airport_icao string, airport_iata string, tz_name string,
        start_time timestamp_ntz, end_time timestamp_ntz, batch_days int, overlap_days int,
        test_set_start_time timestamp_ntz, known_runways array<string>, arr_rwy_model_uri string,
        surface_surveillance_available boolean
    """,
    "airport_bulletins": """
        record_id bigint, airport_id string, start_time timestamp_ntz, datis_time timestamp_ntz,
        arrival_runways string, departure_runways string, weather_report string
    """,
    "aircraft_classes": "record_id bigint, aircraft_type string, category string",
    "runway_model": """
        model_uri string, airport_configuration string, arrival_meter_fix string, runway string
    """,
}

# Schemas of the CSV files written by the extract job and read by the engineering job.
EXTRACT_SCHEMAS = {
    "metering_feed": """
        record_id bigint, gufi string, ts timestamp_ntz,
        arrival_meter_fix string, arrival_runway string,
        arrival_runway_sta timestamp_ntz, arrival_runway_eta timestamp_ntz,
        arrival_stream_class string
    """,
    "track_feed": SOURCE_SCHEMAS["track_messages"],
    "flow_estimates": "record_id bigint, gufi string, ts timestamp_ntz, tfms_eta timestamp_ntz",
    "flight_summary": """
        record_id bigint, gufi string, aircraft_engine_class string, aircraft_type string,
        major_carrier string, carrier string, flight_type string, international boolean,
        arrival_stand_actual string, arrival_stand_actual_time timestamp_ntz,
        arrival_stand_initial_time timestamp_ntz, arrival_movement_area_actual_time timestamp_ntz,
        arrival_runway_actual string, arrival_runway_actual_time timestamp_ntz,
        arrival_runway_scheduled_time timestamp_ntz,
        departure_stand_actual_time timestamp_ntz, departure_stand_initial_time timestamp_ntz,
        departure_movement_area_actual_time timestamp_ntz,
        departure_runway_actual string, departure_runway_actual_time timestamp_ntz,
        departure_runway_scheduled_time timestamp_ntz,
        estimated_departure_clearance_time timestamp_ntz,
        departure_runway_metered_time_value timestamp_ntz,
        actual_departure_runway_delay_vs_schedule double,
        actual_departure_runway_edct_compliance double,
        actual_departure_runway_apreq_compliance double
    """,
    "first_tracked": "gufi string, time_first_tracked timestamp_ntz",
    "surveillance_landings": """
        record_id bigint, gufi string, arrival_runway_actual_time timestamp_ntz,
        arrival_runway_actual string, distance_from_runway double, points_on_runway boolean
    """,
    "landing_position": """
        gufi string, ts timestamp_ntz, arrival_runway_actual_time timestamp_ntz,
        position_timestamp timestamp_ntz, position_altitude double, position_latitude double,
        position_longitude double, position_speed double, position_heading double,
        position_source string
    """,
}


def parse_column_types(schema: str) -> dict[str, str]:
    return dict(column.split() for column in schema.split(","))


def get_extract_columns(name: str) -> list[str]:
    return list(parse_column_types(EXTRACT_SCHEMAS[name]))
