"""Supported file formats and the read and write options needed for lossless data exchange."""

# Timestamps without a time zone are treated as UTC. By default, Spark writes only millisecond precision.
_READ_TIMES = {"timeZone": "UTC"}
_WRITE_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_DIALECT = {"header": "true", "escape": '"'}

READ_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": _READ_TIMES,
    "csv": _READ_TIMES
    | _CSV_DIALECT
    | {"multiLine": "true", "enforceSchema": "false", "nullValue": "\\N"},
}
WRITE_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": _WRITE_TIMES,
    "csv": _WRITE_TIMES
    | _CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}
