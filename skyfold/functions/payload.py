"""Column expressions over stored weather-service reply bodies.

A body is parsed once into a VARIANT, which keeps JSON types apart (``0``
versus ``"0"``, ``[]`` versus ``{}``), so the service's truthy ``error`` field
can be judged exactly as the service's clients do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfold.schemas import MEASURES, Measure

# Reply statuses, in the order a body is checked.
FETCH_FAILED = "fetch_failed"
MALFORMED = "malformed"
API_ERROR = "api_error"
OK = "ok"
INVALID_LOCATION = "invalid_location"

# JSON texts of falsy ``error`` values besides numeric zero and absence.
_FALSY_ERROR_TEXTS = ("null", "false", '""', "[]", "{}")
_ZERO_NUMBER = r"^-?0+(\.0*)?([eE][+-]?[0-9]+)?$"


def parse_object(body: Column) -> Column:
    """VARIANT of a body that is one JSON object, else NULL. Of a repeated key the last value counts.

    The parser stops after the first value, so the body is read as the first of two
    elements of an array. If anything follows the object, the second element is
    missing, another one, or not the last.
    """
    looks_like_object = body.rlike(r"^[ \t\r\n]*\{") & body.rlike(r"\}[ \t\r\n]*$")
    items = F.when(looks_like_object, F.try_parse_json(F.concat(F.lit("["), body, F.lit(",1]"))))
    alone = (F.try_variant_get(items, "$[1]", "int") == 1) & F.variant_get(items, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(items, "$[0]", "variant"))


def error_is_truthy(doc: Column) -> Column:
    """True when the document's ``error`` field is present and truthy."""
    raw = F.to_json(F.variant_get(doc, "$.error", "variant"))
    falsy = raw.isNull() | raw.isin(*_FALSY_ERROR_TEXTS) | raw.rlike(_ZERO_NUMBER)
    return ~falsy


def hourly_struct_type(measures: tuple[Measure, ...] = MEASURES) -> str:
    """DDL of the ``hourly`` object: the hour texts and one double array per measure."""
    parts = ["time: array<string>"] + [f"{m.name}: array<double>" for m in measures]
    return "struct<" + ", ".join(parts) + ">"


def hourly(doc: Column, measures: tuple[Measure, ...] = MEASURES) -> Column:
    """The ``hourly`` object as a struct of arrays; NULL when absent, null or not an object.

    A non-numeric element becomes NULL on its own without voiding its array.
    """
    return F.try_variant_get(doc, "$.hourly", hourly_struct_type(measures))


def has_hourly_object(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.hourly", "map<string,variant>").isNotNull()


def status(body: Column, doc: Column) -> Column:
    """fetch_failed, malformed, api_error or ok, checked in that order."""
    return (
        F.when(body.isNull(), F.lit(FETCH_FAILED))
        .when(doc.isNull(), F.lit(MALFORMED))
        .when(error_is_truthy(doc), F.lit(API_ERROR))
        .otherwise(F.lit(OK))
    )


def missing_names(cols: tuple[str, ...]) -> Column:
    """Array of the names of the NULL columns among ``cols``, in that order."""
    flagged = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())
