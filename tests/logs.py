"""Small hand-built change logs for scenario tests (names and addresses are made up for the tests)."""

import datetime as dt
import json

from rowtide.specs import CHANGE_LOG_SCHEMA

PERSON_TOPIC = "pgsrc.public.person"
DEPT_TOPIC = "mssrc.salesdb.dbo.dept"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def flat(pos, pid, op, first=None, last=None, email=None, arrived=None, **extra):
    row = {"id": pid, "first_name": first, "last_name": last, "email": email, **extra,
           "__op": op, "__table": "person", "__lsn": pos, "__source_ts_ms": 1772323200000 + pos}
    return (pos, PERSON_TOPIC, json.dumps({"id": pid}), json.dumps(row), None, arrived or T0 + dt.timedelta(seconds=pos))


def tomb(pos, pid, topic=PERSON_TOPIC, key="id", arrived=None):
    return (pos, topic, json.dumps({key: pid}), None, None, arrived or T0 + dt.timedelta(seconds=pos))


def envelope(pos, deptno, op, before=None, after=None, arrived=None):
    value = {"before": before, "after": after, "op": op, "ts_ms": 1772323200000 + pos,
             "source": {"version": "2", "connector": "sqlserver", "name": "mssrc", "db": "salesdb", "schema": "dbo",
                        "table": "dept", "lsn": pos, "ts_ms": 1772323200000 + pos}}
    return (pos, DEPT_TOPIC, json.dumps({"deptno": deptno}), json.dumps(value), {"origin": "test"},
            arrived or T0 + dt.timedelta(seconds=pos))


def frame(spark, rows):
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)


# Nine people seeded by a snapshot; rows 4 to 6 repeat rows 1 to 3 under new ids.
SEED = [("Ana", "Lima", "ana@x.test"), ("Bo", "Ng ", "BO@X.TEST"), ("Cé", "Dü", "ce@x.test")]
PEOPLE = SEED + SEED + [("Dan", "Ek", "dan@x.test"), ("Eve", "Fo", "eve@x.test"), ("Gil", "Ha", "gil@x.test")]


def seeded_log():
    return [flat(i, i, "r", *PEOPLE[i - 1]) for i in range(1, 10)]
