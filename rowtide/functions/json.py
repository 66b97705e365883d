"""JSON decoding of change records as column expressions.

Every function returns a ``Column`` so decoding stays inside Spark's generated
code; no Python runs per record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.specs import SOURCE_SCHEMA


#: Stands behind a text while it is read. It differs in every process, so no text can contain it.
_END = f"end_{uuid.uuid4().hex}"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_map(text: Column | str) -> Column:
    """A complete JSON object as MAP<STRING,STRING> (NULL otherwise), parsed once.

    Strings come unquoted, nested objects and arrays as their JSON text, numbers as
    written, JSON null as NULL; a repeated field keeps its last value. White space may
    follow the object, anything else may not: the parser ignores what comes after a value,
    so the text is read as the first of two list elements, and the second must be found.
    """
    text = F.col(text) if isinstance(text, str) else text
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]'))
    parsed = F.from_json(framed, "ARRAY<MAP<STRING,STRING>>", _STRICT)
    # Spark copies an expression to each place that names it; a lambda's variable is computed once.
    whole = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & F.map_contains_key(p[1], _END), p[0]))
    return whole[0]


#: An object of one whole number, without white space, that fits a BIGINT.
_ONE_NUMBER = r'^\{"(\w+)":(-?(?:0|[1-9][0-9]{0,17}))\}\z'


def key_fields(key: str) -> Column:
    """The field names of a record key (NULL if it is no complete object), as ``object_map`` reads them.

    Nearly all keys are one whole number. They are so short that starting a parser costs more than
    reading them, so a pattern reads these and the parser all others.
    """
    name = F.regexp_extract(key, _ONE_NUMBER, 1)
    return F.when(F.col(key).rlike(_ONE_NUMBER), F.array(name)).otherwise(F.map_keys(object_map(key)))


def key_numbers(key: str) -> Column:
    """The fields of a record key as MAP<STRING,BIGINT>, read as in ``key_fields``."""
    name, number = F.regexp_extract(key, _ONE_NUMBER, 1), F.regexp_extract(key, _ONE_NUMBER, 2).try_cast("bigint")
    return F.when(F.col(key).rlike(_ONE_NUMBER), F.create_map(name, number)).otherwise(F.from_json(key, "MAP<STRING,BIGINT>"))


def source(text: Column) -> Column:
    """Parse an envelope's source object (a short JSON text)."""
    return F.from_json(text, SOURCE_SCHEMA)
