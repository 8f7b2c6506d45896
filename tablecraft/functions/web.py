"""Column expressions over raw click events: hosts, URL paths, pages and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Path of a URL: the text after the scheme and host and before any '?'.
_URL_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)"
# Host and path of an http(s) URL, scheme matched without regard to case.
_HTTP_HOST = r"^(?i:https?)://([^/?]*)"
_HTTP_PATH = r"^(?i:https?)://[^/?]*([^?]*)"

# Fields read from the JSON payload of a click event.
PAYLOAD_FIELDS = "country:string,content_type:string,amount:string,currency:string"
# Added behind a payload before it is parsed; found again as the second element only if the
# payload is one complete value.
_END_FIELD, _END_MARK = "_payload_end", "1"


def host_key(col: str = "host") -> Column:
    """Host names compared without regard to case."""
    return F.lower(F.col(col))


def utc_date(col: str = "event_time") -> Column:
    """UTC calendar date of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(F.col(col))


def url_path(col: str = "url") -> Column:
    """Path of a URL, '/' when the URL names no path."""
    path = F.regexp_extract(F.col(col), _URL_PATH, 1)
    return F.when(path == "", F.lit("/")).otherwise(path)


def http_page(col: str) -> Column:
    """Page of an http(s) URL: lower-cased host followed by the path; NULL for other text."""
    url = F.col(col)
    is_http = url.rlike(r"^(?i:https?)://")
    path = F.regexp_extract(url, _HTTP_PATH, 1)
    path = F.when(path == "", F.lit("/")).otherwise(path)
    return F.when(is_http, F.concat(F.lower(F.regexp_extract(url, _HTTP_HOST, 1)), path))


def parse_payload(col: str = "payload") -> Column:
    """Parse a payload into a struct of its known fields; NULL unless it is exactly one JSON object.

    The payload is read as the first of two array elements, the second being an end mark.  Text
    after the object, even text that closes the array early, leaves the mark unread or elsewhere.
    Store the result in a column of its own, so that each payload is parsed once.
    """
    marked = F.concat(F.lit("["), F.col(col), F.lit(f',{{"{_END_FIELD}":"{_END_MARK}"}}]'))
    both = F.from_json(marked, f"array<struct<{PAYLOAD_FIELDS},{_END_FIELD}:string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def first_if_whole(pair: Column) -> Column:
        whole = (F.size(pair) == 2) & (F.get(pair, F.lit(1))[_END_FIELD] == _END_MARK)
        return F.when(whole & F.get(pair, F.lit(0))[_END_FIELD].isNull(), F.get(pair, F.lit(0)))

    # The one-element array binds the parsed pair to a name, so the three uses parse once.
    return F.get(F.transform(F.array(both), first_if_whole), F.lit(0))


def payload_is_object(parsed: Column) -> Column:
    """True when the parsed payload was a JSON object."""
    return parsed.isNotNull()


def payload_field(parsed: Column, field: str) -> Column:
    """A text field of a valid payload; NULL when absent, JSON null or the payload is invalid."""
    return parsed[field]


def payload_amount(parsed: Column) -> Column:
    """The payload's amount as an exact decimal(10,2)."""
    return parsed["amount"].try_cast("decimal(10,2)")


def payload_string(field: str, col: str = "payload") -> Column:
    """A field of a valid payload if it is a JSON string; numbers, objects and the like give NULL."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col(col)), f"$.{field}", "variant"))
    return F.when(kind == "STRING", payload_field(parse_payload(col), field))
