"""HTTP status parsing, content hashing and API key redaction."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, sha2, trim

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

_URL_API_KEY_PATTERN = r"([?&]api_key=)[^&#]*"
_JSON_API_KEY_PATTERN = r'([{,]\s*"api_key"\s*:\s*)"(?:[^"\\]++|\\.)*+"'


def status_code(status: Column | str) -> Column:
    """Parse the status as an integer. Return null unless it is three ASCII digits after trimming spaces."""
    return regexp_substr(trim(status), lit(r"\A[0-9]{3}\z")).cast("int")


def content_hash(body: Column | str) -> Column:
    return sha2(body, 256)


def redact_url(url: Column | str) -> Column:
    return regexp_replace(url, _URL_API_KEY_PATTERN, "$1REDACTED")


def redact_params(params_json: Column | str) -> Column:
    """Redact the API key in a flat JSON object, leaving all other characters unchanged."""
    return regexp_replace(params_json, _JSON_API_KEY_PATTERN, '$1"REDACTED"')
