"""Column expressions over free text: whole numbers, age ranges, country keys and the
quoted report lines the map scripts read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_WHOLE_NUMBER = r"^-?[0-9]+$"

# Age ranges of the age chart: inclusive (low, high, label). An open end is None.
AGE_RANGES: tuple[tuple[int | None, int | None, str], ...] = (
    (None, 20, "0 - 20"),
    (21, 30, "21 - 30"),
    (31, 40, "31 - 40"),
    (41, 50, "41 - 50"),
    (51, 65, "51 - 65"),
    (66, None, "65+"),
)
AGE_NOT_SET = "Not set"
AGE_ERROR = "Error"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space (not only ASCII blanks)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def whole_number(text: Column | str, dtype: str = "decimal(38,0)") -> Column:
    """The text as a whole number after stripping white space; NULL if it is not one."""
    t = strip_space(text)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast(dtype))


def bucket_label(value: Column, ranges: Sequence[tuple[int | None, int | None, str]],
                 no_match_label: str) -> Column:
    """Label of the first inclusive range that holds ``value``; ``no_match_label`` if none."""
    expr = None
    for low, high, label in ranges:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= F.lit(low))
        if high is not None:
            cond = cond & (value <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(no_match_label))


def age_bucket(age_text: Column | str,
               ranges: Sequence[tuple[int | None, int | None, str]] = AGE_RANGES) -> Column:
    """Age chart label for raw age text: ``Not set`` for NULL, ``Error`` for text that is
    not a whole number, else the label of its range. Numbers too long for a decimal lie
    beyond every bound, so their sign decides."""
    raw = _col(age_text)
    text = strip_space(raw)
    beyond = F.when(text.startswith("-"), F.lit(-(10**9))).otherwise(F.lit(10**9))
    age = F.coalesce(whole_number(raw), F.when(text.rlike(_WHOLE_NUMBER), beyond))
    return (F.when(raw.isNull(), F.lit(AGE_NOT_SET))
             .when(age.isNull(), F.lit(AGE_ERROR))
             .otherwise(bucket_label(age, ranges, AGE_ERROR)))


def country_key(text: Column | str) -> Column:
    """Matching key for country text: white space stripped, lower-cased."""
    return F.lower(strip_space(text))


def quoted_pair_line(key: Column | str, value: Column | str, null_key: str = "None") -> Column:
    """``"key", "value"`` with a NULL key written as ``None``; text is not escaped."""
    return F.concat(F.lit('"'), F.coalesce(_col(key), F.lit(null_key)), F.lit('", "'),
                    _col(value).cast("string"), F.lit('"'))


def plain_pair_line(key: Column | str, value: Column | str) -> Column:
    """``key,value`` as in the age chart's input."""
    return F.concat(_col(key), F.lit(","), _col(value).cast("string"))
