"""Declared table shapes: key columns, types, length limits and identities.

Parquet tables enforce neither keys nor ``varchar`` limits, so a ``TableSpec``
carries them and the operators check them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# A broker's records, as ``format("kafka")`` delivers them.
BROKER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", T.ArrayType(T.StructType(
            [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
    ]
)

# Source metadata of a change envelope.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None  # varchar(n): characters, blanks included
    char_length: int | None = None  # char(n): padded with blanks
    guid: bool = False  # canonical 8-4-4-4-12 hexadecimal text


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    keys: tuple[str, ...]
    identity: str | None = None
    identity_start: int = 1
    identity_step: int = 1
    identity_max: int = 2147483647
    topic: str | None = None
    enveloped: bool = False  # the topic's values are change envelopes, not flat rows

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def value_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.name not in self.keys]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

PERSON = TableSpec(
    "person",
    (Column("id", L, False), Column("first_name", S, False, 100),
     Column("last_name", S, False, 100), Column("email", S, False, 400)),
    keys=("id",),
    identity="id",
    topic="pgsrc.public.person",
)

DREAM_ADDRESS = TableSpec(
    "dream_address",
    (Column("id", L, False), Column("street_name", S, False, 500), Column("street_number", L, False),
     Column("street_type", S, False, 100), Column("city", S, False, 100),
     Column("state", S, False, char_length=2), Column("zip", L, False)),
    keys=("id",),
    identity="id",
    topic="pgsrc.public.dream_address",
)

#: Which addresses a person has, and how each is used.
PERSON_ADDRESS = TableSpec(
    "person_address",
    (Column("person_id", L, False), Column("address_id", L, False), Column("kind", S), Column("floor", L)),
    keys=("person_id", "address_id"),
    topic="app.public.person_address",
)

#: The address table as its source declares it: all columns required, whole numbers of 32 bits.
DECLARED_ADDRESS = TableSpec(
    "dream_address",
    (Column("id", I, False), Column("street_name", S, False, 500), Column("street_number", I, False),
     Column("street_type", S, False, 100), Column("city", S, False, 100),
     Column("state", S, False, char_length=2), Column("zip", I, False)),
    keys=("id",),
    topic="app.public.dream_address",
)

DEPT = TableSpec(
    "dept",
    (Column("deptno", L, False), Column("dname", S, True, 14), Column("loc", S, True, 13)),
    keys=("deptno",),
    topic="mssrc.salesdb.dbo.dept",
    enveloped=True,
)

EMP = TableSpec(
    "emp",
    (Column("empno", L, False), Column("ename", S), Column("deptno", L), Column("sal", D)),
    keys=("empno",),
    topic="mssrc.salesdb.dbo.emp",
    enveloped=True,
)

INITIAL_TEST = TableSpec(
    "initial_test",
    (Column("id", I, False), Column("name_test", S, False, 50), Column("desc_test", S, False, 500),
     Column("guid_for_test", S, True, guid=True), Column("insert_date", T.TimestampNTZType(), False)),
    keys=("id",),
    identity="id",
)
