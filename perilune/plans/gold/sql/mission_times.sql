SELECT DISTINCT mission_name, observation_timestamp_utc FROM ephemeris_vectors
