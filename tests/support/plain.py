"""Pure-Python reference implementations of the shared data rules, for the brute-force tests."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

from tests.support.awkward import RECORD_PATHS

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
MISSING_VALUES = (None, "", "null", "NULL", "None", "NA", "N/A", "n/a", "NaN", "nan")
INVALID = object()
TIMEZONE_PATTERN = r"(?:Z|UTC|GMT|[+-]\d\d(?::?\d\d)?)"
YEAR_FIRST_PATTERN = rf"(\d{{4}})-(\d\d)-(\d\d)(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?: ?{TIMEZONE_PATTERN})?)?"
TYPE_NAMES = {"integer": "INT64", "float": "FLOAT64", "numeric": "FLOAT64"}


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its source text."""

    text: str


def trim(text: str | None) -> str | None:
    return text and text.strip(WHITESPACE)


def match(pattern: str, text: str | None) -> re.Match | None:
    return None if text is None else re.fullmatch(pattern, text, re.ASCII | re.DOTALL)


def try_make_datetime(*components: str | int | None) -> datetime | None:
    try:
        return datetime(*(int(component or 0) for component in components))
    except ValueError:
        return None


def fold_to_ascii(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()


def slugify(text: str) -> str:
    return re.sub("[^a-z0-9]+", "_", text).strip("_")


def slug(text: str) -> str:
    return slugify(fold_to_ascii(text.lower()))


def snake(key: str) -> str:
    return slug(
        re.sub("([a-z])(?=[A-Z])", r"\1_", key) if match("[a-z].*", key) else key
    )


def pascal(key: str) -> str:
    return slugify(fold_to_ascii(re.sub("([A-Z][a-z])", r"_\1", key)).lower())


def money(text: str | None) -> float | None:
    if not trim(text):
        return None
    cleaned = "".join(c for c in text if c in "0123456789.,")
    before, separator, after = cleaned.partition("," if "," in cleaned else ".")
    if separator == ",":
        is_decimal = "." in cleaned or len(after) <= 2
    else:
        is_decimal = "." not in after and len(before) <= 3 and len(after) <= 2
    try:
        return float(
            ("." if is_decimal else "").join(
                [before.replace(".", ""), after.replace(".", "")]
            )
        )
    except ValueError:
        return 0.0


def pattern(cell: str | None) -> str:
    if cell in MISSING_VALUES:
        return "null"
    value = trim(cell)
    if match(r"-?\d+", value) and -(2**63) <= int(value) < 2**63:
        return "integer"
    if match(r"-?\d+\.\d{7,}", value) and sum(map(str.isdigit, value)) <= 38:
        return "numeric"
    if match(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", value):
        return "float"
    if value.lower() in ("true", "false"):
        return "boolean"
    time_match = match(r"(\d\d?):(\d\d):(\d\d)(?:\.\d+)?", value)
    if time_match and try_make_datetime(1, 1, 1, *time_match.groups()):
        return "time"
    iso_match = match(YEAR_FIRST_PATTERN, value)
    slash_match = match(r"(\d\d?)/(\d\d?)/(\d{4})( \d\d?:\d\d:\d\d)?", value)
    if (iso_match and iso_match[4]) or (slash_match and slash_match[4]):
        return "timestamp"
    parsed_date = (
        iso_match
        and try_make_datetime(*iso_match.groups())
        or slash_match
        and (
            try_make_datetime(*slash_match.group(3, 2, 1))
            or try_make_datetime(*slash_match.group(3, 1, 2))
        )
    )
    return "date" if parsed_date and 1900 <= parsed_date.year <= 2100 else "string"


def type_of(cell: str | None) -> str:
    return TYPE_NAMES.get(pattern(cell), pattern(cell).upper())


def group_by(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def sort_by_column(rows: Iterable[dict], column: str = "row_seq") -> list[dict]:
    return sorted(rows, key=lambda row: row[column])


def parse_json(text: str | None) -> object:
    def deduplicate_keys(pairs: list) -> dict:
        return {
            key: value
            for n, (key, value) in enumerate(pairs, 1)
            if key not in dict(pairs[n:])
        }

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=int,
            object_pairs_hook=deduplicate_keys,
        )
    except (TypeError, ValueError):
        return INVALID


def get(value: object, *path: str | int) -> object:
    for segment in path:
        if isinstance(segment, int):
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else None
            )
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def text(value: object, *path: str | int) -> str | None:
    value = get(value, *path)
    if isinstance(value, bool):
        return str(value).lower()
    return (
        value.text
        if isinstance(value, JsonNumber)
        else value if isinstance(value, str) else None
    )


def number(value: object, *path: str | int) -> float | None:
    value = get(value, *path)
    return float(value.text) if isinstance(value, JsonNumber) else None


def text_and_number(value: object) -> tuple:
    return (
        (None, number(value)) if isinstance(value, JsonNumber) else (text(value), None)
    )


def listed(value: object, *path: str, of: type = dict) -> list[tuple[int, object]]:
    """Return the elements of type ``of`` in the list at ``path``, with their 1-based positions."""
    value = get(value, *path)
    items = value if isinstance(value, list) else []
    return [
        (position, item)
        for position, item in enumerate(items, 1)
        if isinstance(item, of)
    ]


def iter_leaves(
    value: object, normalize_key: Callable[[str], str], path: tuple = ()
) -> Iterator[tuple[str, object]]:
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_leaves(member, normalize_key, (*path, normalize_key(key)))
    elif isinstance(value, list):
        for position, item in enumerate(value, 1):
            yield from iter_leaves(item, normalize_key, (*path, str(position)))
    else:
        yield "_".join(path), value


def parse_page_records(page: dict) -> list[tuple[int | str, dict]] | None:
    """Return a page's records with their positions (or keys), or None if the page is invalid."""
    body = parse_json(page["body"]) if page["http_status"] == 200 else INVALID
    endpoint = page["endpoint"]
    if endpoint in RECORD_PATHS and isinstance(
        get(body, *RECORD_PATHS[endpoint]), list
    ):
        return listed(body, *RECORD_PATHS[endpoint])
    if endpoint == "imoveis" and isinstance(body, dict):
        return [
            (key, item)
            for key, item in body.items()
            if match(r"\d+", key) and isinstance(item, dict)
        ]
    return [(1, body)] if endpoint == "resumo" and isinstance(body, dict) else None


def get_endpoint_pages(data, *endpoints: str) -> list[dict]:
    return [
        page
        for page in sort_by_column(data.rows("api_pages"), "page_id")
        if page["endpoint"] in endpoints
    ]


def records(data, endpoint: str) -> list[tuple[dict, int, dict]]:
    """Return (page, position, record) for every record of an endpoint, in arrival order."""
    return [
        (page, *entry)
        for page in get_endpoint_pages(data, endpoint)
        for entry in parse_page_records(page) or []
    ]


def file_records(file: dict) -> list[list[str]]:
    """Parse a landed delimited file into records, one character at a time."""
    delimiter = {"chamados": ",", "produtos": "|", "dump": "\t"}.get(
        file["folder"], ";"
    )
    content, rows, pos = file["content"], [], 0
    while pos < len(content):
        start, fields, at_field_start = pos, [""], True
        while pos < len(content) and not content.startswith(("\n", "\r\n"), pos):
            character = content[pos]
            if at_field_start and character == '"' and file["folder"] != "dump":
                pos += 1
                while pos < len(content) and (
                    content[pos] != '"' or content.startswith('""', pos)
                ):
                    fields[-1] += content[pos]
                    pos += 2 if content[pos] == '"' else 1
            elif character == delimiter:
                fields.append("")
            else:
                fields[-1] += character
            pos = pos + 1
            at_field_start = character == delimiter
        if pos > start:
            rows.append(fields)
        pos += 2 if content.startswith("\r\n", pos) else 1
    return rows
