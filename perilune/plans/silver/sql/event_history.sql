WITH sightings AS (
    SELECT *, struct_pack(version_id, event_time, event_end_time, class_type, source_location) AS tracked
    FROM {{event_versions_flatten}}
    WHERE event_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY mission_name, event_type, event_id, bronze_ingested_at
        ORDER BY (source_ingestion_run_id, source_response_hash, element_index) DESC
    ) = 1
), changes AS (
    SELECT
        *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY mission_name, event_type, event_id) AS total
    FROM sightings
    WINDOW in_order AS (PARTITION BY mission_name, event_type, event_id ORDER BY bronze_ingested_at)
    QUALIFY place = 1 OR tracked IS DISTINCT FROM lag(tracked) OVER in_order
)
SELECT
    mission_name, event_type, event_id,
    bronze_ingested_at AS valid_from, lead(bronze_ingested_at) OVER later AS valid_to,
    lead(place) OVER later IS NULL AS is_current,
    version_id, event_time, event_end_time, class_type, source_location,
    coalesce(lead(place) OVER later, total + 1) - place AS sightings
FROM changes
WINDOW later AS (PARTITION BY mission_name, event_type, event_id ORDER BY bronze_ingested_at)
