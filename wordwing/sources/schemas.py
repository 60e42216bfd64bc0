"""Schemas for flight records and the standard tables."""

# The 55 fields of a flight record, in file order, with their types.
FLIGHT_FIELDS = {
    "flight_year": "int",
    "flight_quarter": "int",
    "flight_month": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "flight_date": "date",
    "unique_carrier": "string",
    "airline_id": "bigint",
    "carrier": "string",
    "tail_num": "string",
    "flight_num": "int",
    "origin": "string",
    "origin_city_name": "string",
    "origin_state": "string",
    "origin_state_fips": "string",
    "origin_state_name": "string",
    "origin_wac": "int",
    "dest": "string",
    "dest_city_name": "string",
    "dest_state": "string",
    "dest_state_fips": "string",
    "dest_state_name": "string",
    "dest_wac": "int",
    "crs_dep_time": "string",
    "dep_time": "int",
    "dep_delay": "int",
    "dep_delay_minutes": "int",
    "dep_del15": "int",
    "departure_delay_groups": "int",
    "dep_time_blk": "string",
    "taxi_out": "int",
    "wheels_off": "string",
    "wheels_on": "string",
    "taxi_in": "int",
    "crs_arr_time": "string",
    "arr_time": "int",
    "arr_delay": "int",
    "arr_delay_minutes": "int",
    "arr_del15": "int",
    "arrival_delay_groups": "int",
    "arr_time_blk": "string",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "crs_elapsed_time": "int",
    "actual_elapsed_time": "int",
    "air_time": "int",
    "flight_count": "int",
    "distance_miles": "int",
    "distance_group": "int",
    "carrier_delay": "int",
    "weather_delay": "int",
    "nas_delay": "int",
    "security_delay": "int",
    "late_aircraft_delay": "int",
}

# The natural key of a flight. The destination is not part of it.
FLIGHT_KEY_COLUMNS = ("flight_date", "unique_carrier", "origin", "flight_num")

FLIGHT_RECORD_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in FLIGHT_FIELDS.items()
)
LINES_SCHEMA = "line_id bigint, file_name string, line string"

TABLE_SCHEMAS = {
    "flights": f"record_id bigint, {FLIGHT_RECORD_SCHEMA}, received_at timestamp_ntz",
    "flight_csv": LINES_SCHEMA,
    "flight_store": "row_key string, year_cell string, packed string",
    "airports": (
        "airport string, city_name string, state_code string, state_fips string,"
        " state_name string, wac int"
    ),
    "trip_requests": (
        "request_id bigint, origin string, dest string, start_date date, end_date date"
    ),
    "text_lines": LINES_SCHEMA,
    "doc_lines": LINES_SCHEMA,
    "doc_topics": "line_id bigint, topic string, held_out boolean",
    "doc_edits": "edit_id bigint, doc_key string, edited_at timestamp_ntz, body string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "searches": "search_id bigint, searched_at timestamp_ntz, phrase string",
    "saved_searches": "saved_id bigint, phrase string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}
