"""Reading stored geocoder answers with JSON and higher-order array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlab import schemas


def _first_typed(items: Column, wanted: str) -> Column:
    """First element whose ``types`` list holds ``wanted``; NULL if none."""
    return F.get(F.filter(items, lambda x: F.array_contains(x["types"], F.lit(wanted))), 0)


def country_code_from_answer(response: Column | str) -> Column:
    """Alpha-2 code in a geocoder answer: the first result typed ``country``, then its
    first address component typed ``country``, then ``short_name``.

    Malformed or truncated JSON, an empty list, no ``country`` result, or a first
    ``country`` result without a ``country`` component all give NULL; later results are
    not tried."""
    response = F.col(response) if isinstance(response, str) else response
    # Inside an object, an object in place of the list is an error too. Text after the list
    # is one inside a list, which must hold nothing else.
    alone = F.size(F.from_json(F.concat(F.lit("["), response, F.lit("]")), T.ArrayType(schemas.GEOCODER_ANSWER))) == 1
    answer = T.StructType([T.StructField("results", schemas.GEOCODER_ANSWER)])
    results = F.from_json(F.concat(F.lit('{"results": '), response, F.lit("}")), answer, {"mode": "PERMISSIVE"})["results"]
    country_result = F.when(alone, _first_typed(results, "country"))
    component = _first_typed(country_result["address_components"], "country")
    return component["short_name"]
