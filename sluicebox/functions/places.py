"""Parse place names such as 'Campinas,State of Sao Paulo,Brazil'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, fill_null

UNKNOWN_PLACE = "N/A"
STATE_PREFIX = "State of"
PLACE_PARTS = ("city", "state", "country")


def parse_place_parts(tokens: ColumnLike) -> Column:
    """Build a struct of city, state and country from a place name split on commas.

    A single token is a country. With two tokens, the first is a state if it starts with
    STATE_PREFIX and a city otherwise. Missing parts default to UNKNOWN_PLACE.
    """
    token_count = F.array_size(tokens)
    first_token = F.get(tokens, 0)
    starts_with_state = (token_count == 2) & first_token.startswith(STATE_PREFIX)
    city = F.when((token_count >= 2) & ~starts_with_state, first_token)
    state = F.when(token_count >= 3, F.get(tokens, 1)).when(
        starts_with_state, first_token
    )
    country = F.get(tokens, F.least(token_count, F.lit(3)) - 1)
    parts = (city, F.regexp_replace(state, rf"\A{STATE_PREFIX} ", ""), country)
    return F.struct(
        *(
            fill_null(part, UNKNOWN_PLACE).alias(name)
            for name, part in zip(PLACE_PARTS, parts)
        )
    )
