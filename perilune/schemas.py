"""Data dictionary: column definitions and table specs for the lake."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from perilune.config import RUN_STATUSES
from perilune.sources.partitions import Partitioning

LAYERS = ("config", "landing", "bronze", "silver", "gold", "audit")

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()

# A column name has the same type and meaning in every table that uses it.
COLUMNS: dict[str, tuple[DataType, str]] = {
    # Missions, requests and responses
    "mission_name": (STRING, "Mission on whose behalf the data was fetched"),
    "mission_start_date": (DATE, "First day of the mission"),
    "mission_end_date": (DATE, "Last day of the mission"),
    "source_system": (STRING, "Web service that was asked"),
    "source_endpoint": (STRING, "'vectors' or an event type"),
    "base_url": (STRING, "Address of the web service"),
    "landing_id": (BIGINT, "Number that the fetcher gave the delivery"),
    "ingestion_run_id": (STRING, "Fetch that obtained the response"),
    "request_url": (STRING, "Address that is requested"),
    "request_params_json": (STRING, "Query parameters as a JSON object"),
    "response_status": (STRING, "HTTP status as the fetcher wrote it down"),
    "response_status_code": (INT, "HTTP status"),
    "response_body": (STRING, "The reply, unchanged"),
    "response_body_length": (INT, "Characters in the body"),
    "response_hash": (STRING, "Hex SHA-256 of the UTF-8 body"),
    "ingested_at": (TIMESTAMP, "When the reply was fetched"),
    "ingested_date": (DATE, "UTC day of the fetch"),
    # Lineage
    "source_ingestion_run_id": (STRING, "Fetch that the row was parsed from"),
    "source_response_hash": (STRING, "Hash of the body that the row was parsed from"),
    "bronze_ingested_at": (TIMESTAMP, "When that body was fetched"),
    "processed_at": (TIMESTAMP, "When the row was computed"),
    # State vectors
    "target_body": (STRING, "Body whose state is given"),
    "center": (STRING, "Body at the origin of the coordinates"),
    "observation_julian_date": (DOUBLE, "Time of the state as a Julian date"),
    "observation_timestamp_utc": (TIMESTAMP, "Time of the state"),
    **{f"{axis}_km": (DOUBLE, f"Position along the {axis} axis") for axis in "xyz"},
    **{f"v{axis}_km_s": (DOUBLE, f"Velocity along the {axis} axis") for axis in "xyz"},
    # Space-weather events
    "event_type": (STRING, "CME, FLR, GST, IPS or SEP"),
    "event_id": (STRING, "The service's name for the event"),
    "catalog": (STRING, "List in which the service keeps the event"),
    "event_time": (TIMESTAMP, "When the event happened or began"),
    "event_start_time": (TIMESTAMP, "When a flare began"),
    "event_peak_time": (TIMESTAMP, "When a flare was brightest"),
    "event_end_time": (TIMESTAMP, "When a flare ended"),
    "submission_time": (TIMESTAMP, "When this version was published"),
    "version_id": (INT, "The service's revision number"),
    "location": (STRING, "Where a shock was seen"),
    "source_location": (STRING, "Place on the sun, such as S16E55"),
    "active_region_number": (INT, "Solar region that the event came from"),
    "class_type": (STRING, "Flare class, such as C8.6"),
    "link": (STRING, "The event's page at the service"),
    "instruments_json": (STRING, "JSON array of the instruments that saw the event"),
    "linked_events_json": (STRING, "JSON array of related events"),
    "sent_notifications_json": (STRING, "JSON array of the warnings that were issued"),
    "note": (STRING, "The analyst's free text"),
    "valid_from": (TIMESTAMP, "First fetch that showed these values"),
    "valid_to": (TIMESTAMP, "First fetch that showed other values"),
    "is_current": (BOOLEAN, "Whether no later fetch changed the values"),
    "sightings": (BIGINT, "Fetches that showed these values"),
    # Timeline and dashboards
    "nearby_space_weather_event_count": (BIGINT, "Events with an id inside the window"),
    "nearby_flare_event_count": (BIGINT, "Flares inside the window"),
    "nearby_ips_event_count": (BIGINT, "Shocks inside the window"),
    "nearby_event_types_csv": (STRING, "Sorted event types inside the window"),
    "nearby_flare_classes_csv": (STRING, "Sorted flare classes inside the window"),
    "has_nearby_m_class_flare": (
        BOOLEAN,
        "Whether a class inside the window starts with M",
    ),
    "has_nearby_x_class_flare": (
        BOOLEAN,
        "Whether a class inside the window starts with X",
    ),
    "join_window_hours": (INT, "How far the window reaches to either side"),
    "mission_elapsed_hours": (BIGINT, "Whole hours since the earliest observation"),
    "earth_moon_distance_km": (DOUBLE, "Length of the position vector"),
    "moon_speed_km_s": (DOUBLE, "Length of the velocity vector"),
    "space_weather_activity_level": (STRING, "none, low, moderate or high"),
    "space_weather_activity_score": (INT, "The activity level as 0 to 3"),
    "observation_date": (DATE, "UTC day of the state"),
    "observation_hour_utc": (INT, "UTC hour of the state"),
    "event_date": (DATE, "UTC day of the event"),
    "event_hour_utc": (INT, "UTC hour of the event"),
    "timeline_hours": (BIGINT, "Timeline rows in the group"),
    "avg_earth_moon_distance_km": (DOUBLE, "Mean distance in the group"),
    "min_earth_moon_distance_km": (DOUBLE, "Least distance in the group"),
    "max_earth_moon_distance_km": (DOUBLE, "Greatest distance in the group"),
    "avg_moon_speed_km_s": (DOUBLE, "Mean speed in the group"),
    "max_space_weather_activity_score": (INT, "Greatest score in the group"),
    "none_hours": (BIGINT, "Observation times without activity"),
    "low_hours": (BIGINT, "Observation times of low activity"),
    "moderate_hours": (BIGINT, "Observation times of moderate activity"),
    "high_hours": (BIGINT, "Observation times of high activity"),
    "refreshed": (BOOLEAN, "Whether late events had the day recomputed"),
    "event_id_sketch": (BINARY, "HyperLogLog sketch of the day's event ids"),
    # Audit and quarantine
    "job_name": (STRING, "Job that made the attempt"),
    "run_started_at": (TIMESTAMP, "When the attempt began"),
    "run_finished_at": (TIMESTAMP, "When the attempt ended"),
    "status": (STRING, "State of the attempt"),
    "records_written": (BIGINT, "Bronze rows that the attempt added"),
    "error_message": (STRING, "Why the attempt failed"),
    "created_at": (TIMESTAMP, "When the row was logged"),
    "reason": (STRING, "Why the row was set aside"),
    "raw_record": (
        STRING,
        "A line of a landed text file that could not be read, unchanged",
    ),
    "line_number": (INT, "Place of the line in its block, from 1"),
    "line_text": (STRING, "The line without its ending"),
    "element_index": (INT, "Place of the event in its array, from 0"),
    "member_name": (STRING, "Member of the event object"),
    "value_json": (STRING, "The member's value as JSON"),
    # Monitors
    "window_start": (TIMESTAMP, "Start of the sliding window"),
    "responses": (BIGINT, "Replies in the window"),
    "failures": (BIGINT, "Replies with a status other than 200"),
    "throttled": (BIGINT, "Replies with status 429"),
    "failure_rate": (DOUBLE, "Failures per reply"),
    "flare_time": (TIMESTAMP, "Time of an X-class event"),
    "flare_class": (STRING, "Class of that event"),
    "started_at": (TIMESTAMP, "Time of the burst's first event"),
    "ended_at": (TIMESTAMP, "Time of the burst's last event"),
    "reports": (BIGINT, "Event rows in the burst"),
    "flare_reports": (BIGINT, "Flare rows in the burst"),
    "has_x_class": (BOOLEAN, "Whether a class in the burst starts with X"),
    "start_logged_at": (TIMESTAMP, "When the attempt's start was first logged"),
    "end_logged_at": (TIMESTAMP, "When the attempt's end was first logged"),
    "last_logged_at": (TIMESTAMP, "When anything was last logged for the attempt"),
    "finding": (STRING, "What is wrong with the attempt"),
}


@dataclass(frozen=True)
class TableSpec:
    """A table's location in the lake, its ordered columns, and the constraints enforced on every write."""

    name: str
    layer: str
    description: str
    columns: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    partitioning: Partitioning | None = None

    def __post_init__(self) -> None:
        if self.layer not in LAYERS:
            raise ValueError(
                f"{self.name}: the layer must be one of {LAYERS}, got {self.layer!r}"
            )

    @property
    def folder(self) -> str:
        """The table's path relative to the lake root."""
        return f"{self.layer}/{self.name}"

    @property
    def write_options(self) -> dict[str, str]:
        """Use small row groups for tables with response bodies, to spread the expensive parsing across tasks."""
        return (
            {"parquet.block.size": str(4 << 20)}
            if "response_body" in self.columns
            else {}
        )

    @property
    def column_types(self) -> dict[str, str]:
        return {name: COLUMNS[name][0].simpleString() for name in self.columns}

    @property
    def schema(self) -> StructType:
        schema = StructType()
        for name in self.columns:
            data_type, comment = COLUMNS[name]
            schema.add(name, data_type, name in self.nullable, {"comment": comment})
        return schema


TABLES: dict[str, TableSpec] = {}


def _register_table(
    name: str, layer: str, description: str, columns: tuple[str, ...], **kwargs: Any
) -> TableSpec:
    TABLES[name] = TableSpec(name, layer, description, columns, **kwargs)
    return TABLES[name]


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


OBSERVED_AT = "observation_timestamp_utc"
TRACK_KEY = ("mission_name", "target_body", "center")
POSITION_COLUMNS = ("x_km", "y_km", "z_km")
VELOCITY_COLUMNS = ("vx_km_s", "vy_km_s", "vz_km_s")
STATE_COLUMNS = (*POSITION_COLUMNS, *VELOCITY_COLUMNS)


def _utc_day(timestamp_col: str) -> str:
    return f"date_from_unix_date(floor(unix_seconds({timestamp_col}) / 86400))"


# Partition keys as SQL expressions. An overwrite that specifies its table's key reads only the affected partitions.
OBSERVED_DAY = _utc_day(OBSERVED_AT)
WINDOW_DAY = _utc_day("window_start")
_BY_MISSION = Partitioning("mission_name")
_BY_RUN = Partitioning("ingestion_run_id")

# Configuration and landing

SOURCE_ENDPOINTS = _register_table(
    "source_endpoints",
    "config",
    "The endpoints that are polled",
    _split_names("source_endpoint source_system base_url"),
)
MISSIONS = _register_table(
    "missions",
    "config",
    "The missions and their windows",
    _split_names("mission_name mission_start_date mission_end_date"),
)
MISSION_WINDOWS = _register_table(
    "mission_windows",
    "config",
    "The missions that have an event window of their own",
    _split_names("mission_name join_window_hours"),
)
REQUESTS = _register_table(
    "requests",
    "config",
    "What the fetcher must ask for",
    _split_names(
        "mission_name source_endpoint source_system request_url request_params_json"
    ),
)
LANDED = _register_table(
    "landed_responses",
    "landing",
    "Replies as the fetcher left them",
    _split_names(
        """landing_id ingestion_run_id source_endpoint request_url request_params_json
              response_status response_body ingested_at mission_name"""
    ),
    nullable=_split_names("response_status response_body mission_name"),
)
ACCEPTED = _register_table(
    "accepted_responses",
    "landing",
    "Landed replies that are fit for Bronze",
    _split_names(
        """landing_id ingestion_run_id source_endpoint request_url request_params_json
              response_status_code response_body ingested_at mission_name"""
    ),
    nullable=("mission_name",),
)

# Bronze

RAW_VECTORS = _register_table(
    "raw_vector_responses",
    "bronze",
    "Ephemeris replies, each body once, error replies included",
    _split_names(
        """ingestion_run_id source_system source_endpoint request_url request_params_json
              response_status_code response_body response_hash ingested_at ingested_date
              mission_name mission_start_date mission_end_date"""
    ),
    nullable=("response_body", *MISSIONS.columns),
)
RAW_EVENTS = _register_table(
    "raw_event_responses",
    "bronze",
    "Space-weather replies, each body once per event type, error replies included",
    _split_names(
        """ingestion_run_id source_system source_endpoint event_type request_url request_params_json
              response_status_code response_body response_hash ingested_at ingested_date
              mission_name mission_start_date mission_end_date"""
    ),
    # Rows written with the legacy schema have no event type or ingestion date.
    nullable=(*RAW_VECTORS.nullable, "event_type", "ingested_date"),
)
DELIVERIES = _register_table(
    "stored_deliveries",
    "bronze",
    "The streams' index of stored bodies, with the delivery that a stream took each from",
    _split_names(
        "source_endpoint response_hash response_body_length landing_id ingested_at"
    ),
    nullable=_split_names("response_body_length landing_id"),
    partitioning=Partitioning("response_hash"),
)

# Silver

VECTORS = _register_table(
    "ephemeris_vectors",
    "silver",
    "Position and velocity of a body at one time, from one fetch",
    _split_names("""source_ingestion_run_id source_response_hash target_body center
              observation_julian_date observation_timestamp_utc x_km y_km z_km vx_km_s vy_km_s vz_km_s
              mission_name bronze_ingested_at processed_at"""),
    partitioning=Partitioning(OBSERVED_DAY, monthly=True, arrive_grouped=True),
)
_EVENT_FIELDS = _split_names(
    """event_id catalog event_time event_start_time event_peak_time event_end_time
                          submission_time version_id location source_location active_region_number
                          class_type link instruments_json linked_events_json sent_notifications_json note"""
)
EVENTS = _register_table(
    "weather_events",
    "silver",
    "A space-weather event as one mission received it",
    (
        *_split_names("source_ingestion_run_id source_response_hash event_type"),
        *_EVENT_FIELDS,
        *_split_names("mission_name bronze_ingested_at processed_at"),
    ),
    nullable=_EVENT_FIELDS,
    partitioning=Partitioning("mission_name", sorted_by=("event_time",)),
)
EVENT_HISTORY = _register_table(
    "event_history",
    "silver",
    "What was known about an event, and from when to when",
    _split_names(
        """mission_name event_type event_id valid_from valid_to is_current
              version_id event_time event_end_time class_type source_location sightings"""
    ),
    nullable=_split_names(
        "valid_to version_id event_time event_end_time class_type source_location"
    ),
)
HOURLY = _register_table(
    "hourly",
    "silver",
    "Each distinct state vector with the events around its time",
    _split_names(
        """observation_timestamp_utc target_body center x_km y_km z_km vx_km_s vy_km_s vz_km_s
              mission_name nearby_space_weather_event_count nearby_flare_event_count nearby_ips_event_count
              nearby_event_types_csv nearby_flare_classes_csv has_nearby_m_class_flare
              has_nearby_x_class_flare join_window_hours processed_at"""
    ),
    partitioning=Partitioning(OBSERVED_DAY, monthly=True),
)
TRACK_TIMES = _register_table(
    "track_times",
    "silver",
    "Observation times that a flare reported later may still raise an alert for",
    (*TRACK_KEY, OBSERVED_AT),
    partitioning=_BY_MISSION,
)
FLARE_TRIGGERS = _register_table(
    "flare_triggers",
    "silver",
    "X-class events that a vector arriving later may still lie near",
    _split_names("mission_name flare_time flare_class"),
    partitioning=_BY_MISSION,
)

# Gold

_TIMELINE_FACTS = _split_names(
    """mission_elapsed_hours target_body center earth_moon_distance_km moon_speed_km_s
                            x_km y_km z_km vx_km_s vy_km_s vz_km_s nearby_space_weather_event_count
                            nearby_event_types_csv nearby_flare_classes_csv has_nearby_m_class_flare
                            has_nearby_x_class_flare space_weather_activity_level"""
)
TIMELINE = _register_table(
    "timeline",
    "gold",
    "Each state with elapsed time, distance, speed and activity level",
    ("mission_name", OBSERVED_AT, *_TIMELINE_FACTS, "processed_at"),
    partitioning=Partitioning(OBSERVED_DAY, monthly=True, arrive_grouped=True),
)
SERVING_TIMELINE = _register_table(
    "serving_timeline",
    "gold",
    "Hourly facts for dashboards",
    (
        *_split_names(
            "mission_name observation_timestamp_utc observation_date observation_hour_utc"
        ),
        *_TIMELINE_FACTS,
        *_split_names("space_weather_activity_score processed_at"),
    ),
    partitioning=Partitioning("observation_date", monthly=True, arrive_grouped=True),
)
_EVENT_DETAILS = _split_names(
    """event_id event_time event_date event_hour_utc catalog class_type location
                           source_location active_region_number version_id link instruments_json
                           linked_events_json sent_notifications_json note"""
)
SERVING_EVENTS = _register_table(
    "serving_events",
    "gold",
    "Event details for dashboards",
    (
        *_split_names("mission_name event_type"),
        *_EVENT_DETAILS,
        *_split_names(
            "source_ingestion_run_id source_response_hash bronze_ingested_at processed_at"
        ),
    ),
    nullable=_EVENT_DETAILS,
    partitioning=Partitioning("mission_name", arrive_grouped=True),
)
SERVING_SUMMARY = _register_table(
    "serving_summary",
    "gold",
    "Hours, events, distance and speed by mission, day and activity level",
    _split_names(
        """mission_name observation_date space_weather_activity_level timeline_hours
              nearby_space_weather_event_count avg_earth_moon_distance_km min_earth_moon_distance_km
              max_earth_moon_distance_km avg_moon_speed_km_s max_space_weather_activity_score"""
    ),
    partitioning=Partitioning("observation_date", monthly=True),
)
DAILY_ACTIVITY = _register_table(
    "daily_activity",
    "gold",
    "Hours by activity level for each mission day",
    _split_names(
        "mission_name observation_date none_hours low_hours moderate_hours high_hours refreshed"
    ),
    partitioning=_BY_MISSION,
)
EVENT_SKETCHES = _register_table(
    "event_sketches",
    "gold",
    "A mergeable summary of the event ids of each type and day",
    _split_names("event_type event_date event_id_sketch"),
)
FLARE_ALERTS = _register_table(
    "flare_alerts",
    "gold",
    "Observation times near an X-class flare",
    (*TRACK_KEY, OBSERVED_AT, "flare_time", "flare_class"),
    partitioning=_BY_MISSION,
)
EVENT_BURSTS = _register_table(
    "event_bursts",
    "gold",
    "Stretches of a mission's events without a long pause",
    _split_names("mission_name started_at ended_at reports flare_reports has_x_class"),
    partitioning=_BY_MISSION,
)

# Audit

_RUN_DETAILS = _split_names(
    """job_name source_system source_endpoint run_started_at run_finished_at status
                         records_written error_message created_at"""
)
INGESTION_RUNS = _register_table(
    "ingestion_runs",
    "audit",
    "Log of ingestion attempts by run and endpoint",
    ("ingestion_run_id", *_RUN_DETAILS),
    nullable=_RUN_DETAILS,
    allowed_values={"status": RUN_STATUSES},
    partitioning=_BY_RUN,
)
REJECTED_RESPONSES = _register_table(
    "rejected_responses",
    "audit",
    "Landed replies that cannot be stored in Bronze",
    (*LANDED.columns, "raw_record", "reason"),
    nullable=(*LANDED.columns, "raw_record"),
    # Partition by ID range, since the landing IDs within a batch are close together.
    partitioning=Partitioning("landing_id div 100000"),
)
REJECTED_LINES = _register_table(
    "rejected_vector_lines",
    "audit",
    "Ephemeris lines that parsing drops",
    _split_names("ingestion_run_id line_number line_text reason"),
)
MALFORMED_EVENT_RESPONSES = _register_table(
    "malformed_event_responses",
    "audit",
    "Successful event replies whose body is not a JSON array",
    (*RAW_EVENTS.columns, "reason"),
    nullable=RAW_EVENTS.nullable,
)
REJECTED_VALUES = _register_table(
    "rejected_event_values",
    "audit",
    "Values of event members that parsing turns into null",
    _split_names(
        """source_ingestion_run_id source_response_hash event_type element_index
              member_name value_json reason"""
    ),
)
STALE_DAYS = _register_table(
    "stale_days",
    "audit",
    "Days of the Gold tables that the current batch of the stream must recompute",
    ("observation_date",),
)
ENDPOINT_ERRORS = _register_table(
    "endpoint_errors",
    "audit",
    "Error rate of each endpoint over sliding windows",
    _split_names(
        "source_endpoint window_start responses failures throttled failure_rate"
    ),
    partitioning=Partitioning(WINDOW_DAY, monthly=True),
)
RUN_PROGRESS = _register_table(
    "run_progress",
    "audit",
    "What the log has shown of each attempt so far",
    _split_names(
        "ingestion_run_id source_endpoint start_logged_at end_logged_at last_logged_at"
    ),
    nullable=_split_names("source_endpoint start_logged_at end_logged_at"),
    partitioning=_BY_RUN,
)
RUN_WATCHLIST = _register_table(
    "run_watchlist",
    "audit",
    "The open attempts that are not overdue yet, and the attempt that was logged last",
    RUN_PROGRESS.columns,
    nullable=RUN_PROGRESS.nullable,
)
RUN_FINDINGS = _register_table(
    "run_findings",
    "audit",
    "Attempts that hang, were slow, or ended without a start",
    _split_names(
        "ingestion_run_id source_endpoint start_logged_at end_logged_at finding"
    ),
    nullable=_split_names("start_logged_at end_logged_at"),
    partitioning=_BY_RUN,
)
