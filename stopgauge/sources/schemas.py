"""Schemas for the raw tables.

All timetable columns are strings: casting them is a modelling decision that belongs in staging.
"""

FEED_COLUMNS = {
    "stops": (
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    ),
    "stop_times": (
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
    ),
    "trips": ("trip_id", "route_id", "service_id", "trip_headsign", "direction_id"),
    "routes": ("route_id", "route_short_name", "route_long_name", "route_type"),
    "calendar_dates": ("service_id", "date", "exception_type"),
}
FEED_TABLES = tuple(FEED_COLUMNS)

# The only columns that are not required to build the warehouse.
UNSTAGED_COLUMNS = ("arrival_time", "direction_id")

# Neighbourhood code and name, district code, municipality code and name.
ZONE_COLUMNS = ("buurtcode", "buurtnaam", "wijkcode", "gemeentecode", "gemeentenaam")
POPULATION = "aantal_inwoners"


def build_string_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    **{table: build_string_schema(*columns) for table, columns in FEED_COLUMNS.items()},
    "buurten": f"{build_string_schema(*ZONE_COLUMNS)}, {POPULATION} int, geometry binary",
    "zone_centres": build_string_schema(
        "stop_id", *ZONE_COLUMNS, POPULATION, "center_lon", "center_lat"
    ),
    "study_areas": "area_id bigint, area_name string, outline_wkt string",
    "boundary_files": "file_id bigint, file_name string, content binary",
    "feed_archives": (
        "archive_id bigint, feed_id string, published_at timestamp_ntz,"
        " received_at timestamp_ntz, content binary"
    ),
    "trip_revisions": (
        f"revision_id bigint, {build_string_schema(*FEED_COLUMNS['trips'], 'change_type')},"
        " published_at timestamp_ntz, received_at timestamp_ntz"
    ),
}
