"""DuckDB SQL stating what the change-capture jobs return, over the input tables as views.

These statements are the independent reference the tests compare the Spark jobs
with. They are written per record and per key in plain SQL and share one
decoding step.
"""

# Decoding of every change_log row: reason, key_id, payload fields and row field names.
DECODED = """
d0 AS (
  SELECT *, try_cast(key AS JSON) AS kj,
         CASE WHEN value IS NOT NULL AND rtrim(value) LIKE '%}' THEN try_cast(value AS JSON) END AS vj
  FROM change_log
),
d AS (
  SELECT pos, topic, key, value, headers, arrived_at,
    CASE WHEN key IS NULL THEN 'no_key'
         WHEN coalesce(json_type(kj) = 'OBJECT', false) = false THEN 'bad_key'
         WHEN value IS NOT NULL AND coalesce(json_type(vj) = 'OBJECT', false) = false THEN 'bad_value'
    END AS reason,
    CASE WHEN json_type(kj) = 'OBJECT' AND len(json_keys(kj)) = 1
              AND json_type(kj, '$.' || json_keys(kj)[1]) IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(kj, '$.' || json_keys(kj)[1]) AS BIGINT) END AS key_id,
    value IS NULL AS tombstone,
    coalesce(list_contains(json_keys(vj), 'op') AND (list_contains(json_keys(vj), 'after') OR list_contains(json_keys(vj), 'before')), false) AS envelope,
    vj
  FROM d0
),
v AS (
  SELECT *,
    CASE WHEN tombstone THEN 'd' WHEN envelope THEN json_extract_string(vj, '$.op') ELSE json_extract_string(vj, '$.__op') END AS op,
    CASE WHEN envelope THEN CASE WHEN json_type(vj, '$.after') = 'OBJECT' THEN json_extract(vj, '$.after') END
         WHEN NOT tombstone THEN vj END AS row_j
  FROM d WHERE reason IS NULL AND key_id IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + DECODED.strip() + ",\n" + body


def _latest(topic: str, deletes: bool = True, extra_filter: str = "TRUE") -> str:
    # The highest-pos record per key; at equal pos a delete (tombstone or 'd') ranks first.
    delete_filter = "" if deletes else "AND NOT (tombstone OR op = 'd')"
    return f"""
t AS (SELECT * FROM v WHERE topic = '{topic}' {delete_filter} AND {extra_filter}),
r AS (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY pos DESC, (tombstone OR op = 'd') DESC) AS rn FROM t),
latest AS (SELECT * FROM r WHERE rn = 1 AND NOT (tombstone OR op = 'd'))
"""


PERSON_COLS = """key_id AS id, json_extract_string(row_j, '$.first_name') AS first_name,
  json_extract_string(row_j, '$.last_name') AS last_name, json_extract_string(row_j, '$.email') AS email"""

LIVE_PERSON_SQL = _with(_latest("pgsrc.public.person") + f"SELECT {PERSON_COLS} FROM latest")

PERSON_UPSERT_ONLY_SQL = _with(_latest("pgsrc.public.person", deletes=False) + f"SELECT {PERSON_COLS} FROM latest")

EMP_COLS = """key_id AS empno, json_extract_string(row_j, '$.ename') AS ename,
  CAST(json_extract(row_j, '$.deptno') AS BIGINT) AS deptno, CAST(json_extract(row_j, '$.sal') AS DOUBLE) AS sal"""

LIVE_EMP_SQL = _with(_latest("mssrc.salesdb.dbo.emp") + f"SELECT {EMP_COLS} FROM latest")

DEPT_COLS = """key_id AS deptno, json_extract_string(row_j, '$.dname') AS dname, json_extract_string(row_j, '$.loc') AS loc"""

_DEPT_STOP = """(SELECT min(pos) FROM v WHERE topic = 'mssrc.salesdb.dbo.dept' AND row_j IS NOT NULL AND op <> 'd'
   AND len(list_filter(json_keys(row_j), lambda k: k NOT IN ('deptno', 'dname', 'loc'))) > 0)"""

DEPT_UPSERT_SQL = _with(
    _latest("mssrc.salesdb.dbo.dept", deletes=False, extra_filter=f"pos < coalesce({_DEPT_STOP}, 9223372036854775807)")
    + f"SELECT {DEPT_COLS} FROM latest"
)

ADDRESS_FIELDS = "('id', 'street_name', 'street_number', 'street_type', 'city', 'state', 'zip')"
_ADDRESS_STOP = f"""(SELECT min(pos) FROM v WHERE topic = 'pgsrc.public.dream_address' AND row_j IS NOT NULL
   AND len(list_filter(json_keys(row_j), lambda k: k NOT LIKE '\\_\\_%' ESCAPE '\\' AND k NOT IN {ADDRESS_FIELDS})) > 0)"""

LIVE_ADDRESS_SQL = _with(
    _latest("pgsrc.public.dream_address", extra_filter=f"pos < coalesce({_ADDRESS_STOP}, 9223372036854775807)")
    + """SELECT key_id AS id, json_extract_string(row_j, '$.street_name') AS street_name,
  CAST(json_extract(row_j, '$.street_number') AS BIGINT) AS street_number,
  json_extract_string(row_j, '$.street_type') AS street_type, json_extract_string(row_j, '$.city') AS city,
  json_extract_string(row_j, '$.state') AS state, CAST(json_extract(row_j, '$.zip') AS BIGINT) AS zip FROM latest"""
)

ADDRESS_TYPE_COUNTS_SQL = _with(
    _latest("pgsrc.public.dream_address")
    + """SELECT lower(rtrim(json_extract_string(row_j, '$.street_type'))) AS street_type, count(*) AS addresses
FROM latest WHERE json_extract_string(row_j, '$.street_type') IS NOT NULL GROUP BY 1"""
)

EMP_WITH_DEPT_SQL = _with(
    _latest("mssrc.salesdb.dbo.emp")
    + f""", emp AS (SELECT {EMP_COLS} FROM latest),
t2 AS (SELECT * FROM v WHERE topic = 'mssrc.salesdb.dbo.dept'),
r2 AS (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY pos DESC, (tombstone OR op = 'd') DESC) AS rn FROM t2),
dept AS (SELECT {DEPT_COLS} FROM r2 WHERE rn = 1 AND NOT (tombstone OR op = 'd'))
SELECT e.empno, e.ename, e.sal, e.deptno, d.dname, d.loc FROM emp e JOIN dept d ON e.deptno = d.deptno"""
)

DECODE_CHANGE_RECORDS_SQL = _with(
    """x AS (SELECT * FROM v WHERE topic NOT LIKE '\\_\\_%' ESCAPE '\\')
SELECT pos, topic, key_id, op, tombstone,
  CASE WHEN tombstone THEN NULL WHEN envelope THEN CAST(json_extract(vj, '$.source.ts_ms') AS BIGINT)
       ELSE CAST(json_extract(vj, '$.__source_ts_ms') AS BIGINT) END AS source_ts_ms, headers FROM x"""
)

MALFORMED_RECORDS_SQL = _with("x AS (SELECT 1) SELECT pos, topic, reason, arrived_at FROM d WHERE reason IS NOT NULL")

READ_CHANGE_RANGE_SQL = "SELECT * FROM change_log WHERE topic = 'pgsrc.public.person'"

DEDUPE_REDELIVERIES_SQL = """
SELECT topic, pos, key, value, arg_min(headers, arrived_at) AS headers, min(arrived_at) AS arrived_at
FROM change_log GROUP BY topic, pos, key, value"""

SUBSCRIBE_TOPICS_SQL = "SELECT * FROM change_log WHERE regexp_full_match(topic, 'pgsrc\\.public\\..*')"

ROUTE_TOPICS_SQL = """
SELECT topic, CASE WHEN regexp_full_match(topic, '([^.]+)\\.([^.]+)\\.([^.]+)')
                   THEN regexp_replace(topic, '^([^.]+)\\.([^.]+)\\.([^.]+)$', '\\3') ELSE topic END AS routed,
       count(*) AS records
FROM change_log GROUP BY topic"""

UNWRAP_ENVELOPES_SQL = _with(
    """x AS (SELECT * FROM v WHERE topic LIKE 'mssrc.%' AND NOT (envelope AND op = 'd'))
SELECT pos, topic, key_id, CAST(row_j AS VARCHAR) AS row FROM x"""
)

UNWRAP_WITH_METADATA_SQL = _with(
    """x AS (SELECT * FROM v WHERE topic = 'mssrc.salesdb.dbo.emp' AND envelope AND NOT tombstone AND op IN ('r', 'c', 'u'))
SELECT CAST(json_extract(row_j, '$.empno') AS BIGINT) AS empno, json_extract_string(row_j, '$.ename') AS ename,
  CAST(json_extract(row_j, '$.deptno') AS BIGINT) AS deptno, CAST(json_extract(row_j, '$.sal') AS DOUBLE) AS sal,
  op AS __op, json_extract_string(vj, '$.source.table') AS __table, CAST(json_extract(vj, '$.source.lsn') AS BIGINT) AS __lsn,
  CAST(json_extract(vj, '$.source.ts_ms') AS BIGINT) AS __source_ts_ms FROM x"""
)

EMIT_TOMBSTONES_SQL = _with(
    """x AS (SELECT * FROM v WHERE topic LIKE 'mssrc.%' AND envelope AND NOT tombstone)
SELECT pos, topic, key_id, op, false AS tombstone FROM x
UNION ALL SELECT pos, topic, key_id, 'd', true FROM x WHERE op = 'd'"""
)

INCLUDE_TABLES_SQL = _with(
    """x AS (SELECT * FROM v WHERE envelope AND NOT tombstone AND topic NOT LIKE '\\_\\_%' ESCAPE '\\')
SELECT pos, topic, key_id, op FROM x
WHERE json_extract_string(vj, '$.source.schema') || '.' || json_extract_string(vj, '$.source.table') IN ('dbo.dept')"""
)

KEYED_ROWS_SQL = _with(
    """x AS (SELECT * FROM v WHERE topic = 'pgsrc.public.person')
SELECT key_id AS id, json_extract_string(row_j, '$.first_name') AS first_name,
  json_extract_string(row_j, '$.last_name') AS last_name, json_extract_string(row_j, '$.email') AS email,
  pos AS _pos, tombstone AS _deleted FROM x"""
)

TOPIC_NAMES_SQL = _with(
    """x AS (SELECT * FROM v WHERE envelope AND NOT tombstone AND topic NOT LIKE '\\_\\_%' ESCAPE '\\')
SELECT pos, 'mssrc.' || json_extract_string(vj, '$.source.db') || '.' || json_extract_string(vj, '$.source.schema')
  || '.' || json_extract_string(vj, '$.source.table') AS topic_name FROM x"""
)

NET_CHANGES_SQL = _with(
    """t AS (SELECT * FROM v WHERE topic = 'mssrc.salesdb.dbo.dept'),
b AS (SELECT min(pos) FILTER (WHERE envelope AND NOT tombstone AND op <> 'r') AS lo, max(pos) AS hi FROM t),
e AS (SELECT DISTINCT pos, key_id, CASE WHEN op = 'r' THEN 'c' ELSE op END AS op,
        CAST(json_extract(vj, '$.after') AS VARCHAR) AS after
      FROM t, b WHERE envelope AND NOT tombstone AND pos BETWEEN b.lo AND b.hi),
k AS (SELECT key_id, arg_min(op, pos) AS first_op, arg_max(op, pos) AS last_op, max(pos) AS last_pos,
             arg_max(after, pos) AS after FROM e GROUP BY key_id)
SELECT key_id,
  CASE WHEN first_op = 'c' THEN 'insert' WHEN last_op = 'd' THEN 'delete' ELSE 'update' END AS change,
  last_pos, CASE WHEN last_op = 'd' THEN NULL ELSE after END AS row
FROM k WHERE NOT (first_op = 'c' AND last_op = 'd')"""
)

CAPTURE_CHANGES_SQL = """
SELECT coalesce(n.id, o.id) AS id,
  CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  o.first_name AS before_first_name, o.last_name AS before_last_name, o.email AS before_email, o.updated_at AS before_updated_at,
  n.first_name AS after_first_name, n.last_name AS after_last_name, n.email AS after_email, n.updated_at AS after_updated_at
FROM person_prev o FULL OUTER JOIN person_src n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
   OR o.email IS DISTINCT FROM n.email OR o.updated_at IS DISTINCT FROM n.updated_at"""

SYNC_BY_DIFF_SQL = "SELECT id, first_name, last_name, email, updated_at FROM person_src"

SNAPSHOT_EVENTS_SQL = "SELECT id, 'r' AS op, CAST(0 AS BIGINT) AS pos, first_name, last_name, email FROM person_src"

_FIELDS = """x AS (
  SELECT pos, topic, tombstone,
    CASE WHEN envelope THEN (CASE WHEN op = 'd' THEN
           CASE WHEN json_type(vj, '$.before') = 'OBJECT' THEN json_keys(json_extract(vj, '$.before')) END
         ELSE CASE WHEN json_type(vj, '$.after') = 'OBJECT' THEN json_keys(json_extract(vj, '$.after')) END END)
         ELSE list_filter(json_keys(vj), lambda k: NOT starts_with(k, '__')) END AS fields
  FROM v WHERE NOT tombstone AND topic NOT LIKE '\\_\\_%' ESCAPE '\\')"""

SCHEMA_VIOLATIONS_SQL = _with(
    _FIELDS
    + """, f AS (SELECT topic, arg_min(fields, pos) AS schema FROM x GROUP BY topic),
u AS (SELECT x.pos, x.topic, list_sort(list_distinct(list_filter(x.fields, lambda k: NOT list_contains(coalesce(f.schema, []), k)))) AS unknown
      FROM x JOIN f USING (topic) WHERE x.fields IS NOT NULL)
SELECT pos, topic, unknown FROM u WHERE len(unknown) > 0"""
)

SCHEMA_HISTORY_SQL = _with(
    _FIELDS
    + """, y AS (SELECT topic, pos, list_sort(fields) AS cols FROM x WHERE fields IS NOT NULL),
z AS (SELECT *, lag(cols) OVER (PARTITION BY topic ORDER BY pos) AS prev FROM y),
w AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> cols THEN 1 ELSE 0 END) OVER (PARTITION BY topic ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM z),
g AS (SELECT topic, CAST(version AS INTEGER) AS version, any_value(cols) AS columns, min(pos) AS first_pos, max(pos) AS last_pos
      FROM w GROUP BY topic, version),
h AS (SELECT *, lag(columns) OVER (PARTITION BY topic ORDER BY version) AS pc FROM g)
SELECT topic, version, columns, first_pos, last_pos,
  CASE WHEN pc IS NULL THEN [] ELSE list_sort(list_filter(columns, lambda c: NOT list_contains(pc, c))) END AS added,
  CASE WHEN pc IS NULL THEN [] ELSE list_sort(list_filter(pc, lambda c: NOT list_contains(columns, c))) END AS dropped
FROM h"""
)

_MEDIAN = """(SELECT pos FROM (SELECT DISTINCT pos FROM change_log WHERE topic = 'pgsrc.public.person')
  ORDER BY pos LIMIT 1 OFFSET (SELECT (count(DISTINCT pos) - 1) // 2 FROM change_log WHERE topic = 'pgsrc.public.person'))"""

PERSON_AS_OF_POSITION_SQL = _with(
    _latest("pgsrc.public.person", extra_filter=f"pos <= {_MEDIAN}") + f"SELECT {PERSON_COLS} FROM latest"
)

TOPIC_SUMMARY_SQL = """
SELECT topic, count(*) AS records, count(DISTINCT key) AS distinct_keys, count(*) FILTER (WHERE value IS NULL) AS tombstones,
  min(pos) AS min_pos, max(pos) AS max_pos, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM change_log GROUP BY topic"""

CHANGE_SKEW_PROFILE_SQL = """
WITH k AS (SELECT topic, key, count(*) AS records FROM change_log WHERE key IS NOT NULL GROUP BY topic, key),
t AS (SELECT topic, sum(records) AS total FROM k GROUP BY topic)
SELECT topic, key, records, records / total AS share,
  CASE WHEN records / total >= 0.01 THEN 'dominant' WHEN records / total < 0.0001 THEN 'rare' ELSE 'middling' END AS class
FROM k JOIN t USING (topic)"""

OUT_OF_ORDER_CHANGES_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS rid FROM change_log WHERE key IS NOT NULL)
SELECT any_value(a.topic) AS topic, any_value(a.key) AS key, any_value(a.pos) AS pos,
  any_value(a.arrived_at) AS arrived_at, max(b.pos) AS overtaken_by
FROM c a JOIN c b ON a.topic = b.topic AND a.key = b.key AND b.pos > a.pos AND b.arrived_at < a.arrived_at
GROUP BY a.rid"""

REPLICA_STATUS_SQL = """
WITH a AS (SELECT replica_id, max(_pos) AS applied_pos FROM person_replica GROUP BY replica_id),
p AS (SELECT DISTINCT pos FROM change_log WHERE topic = 'pgsrc.public.person')
SELECT m.replica_id, m.group_id, m.role_desc, m.replica_server_name, a.applied_pos,
  (SELECT max(pos) FROM p) AS newest_pos,
  (SELECT count(*) FROM p WHERE a.applied_pos IS NULL OR p.pos > a.applied_pos) AS pending
FROM replica_member m LEFT JOIN a USING (replica_id)"""

REPLICA_RECONCILE_SQL = """
WITH ids AS (SELECT DISTINCT replica_id FROM person_replica),
s AS (SELECT ids.replica_id, p.* FROM ids, person_src p),
r AS (SELECT * FROM person_replica WHERE NOT _deleted),
j AS (SELECT coalesce(s.replica_id, r.replica_id) AS replica_id, coalesce(s.id, r.id) AS id, s.id AS sid, r.id AS rid,
        list_filter(['email', 'first_name', 'last_name'], lambda c: CASE c WHEN 'email' THEN s.email IS DISTINCT FROM r.email
                 WHEN 'first_name' THEN s.first_name IS DISTINCT FROM r.first_name
                 ELSE s.last_name IS DISTINCT FROM r.last_name END) AS diff
      FROM s FULL OUTER JOIN r ON s.replica_id = r.replica_id AND s.id = r.id)
SELECT replica_id, id,
  CASE WHEN rid IS NULL THEN 'missing' WHEN sid IS NULL THEN 'extra' ELSE 'different' END AS status,
  CASE WHEN rid IS NOT NULL AND sid IS NOT NULL THEN diff ELSE [] END AS differing
FROM j WHERE rid IS NULL OR sid IS NULL OR len(diff) > 0"""

REPLICA_SYNC_SQL = _with(
    _latest("pgsrc.public.person") + f"SELECT m.replica_id, p.* FROM replica_member m, (SELECT {PERSON_COLS} FROM latest) p"
)

# Per target: keys named by any valid record below the stopping position, and those whose last record is no delete.
SETTLED_TARGETS_SQL = _with("""
a AS (
  SELECT regexp_extract(topic, '[^.]+$') AS target, key_id, pos, tombstone OR coalesce(envelope AND op = 'd', false) AS deleted,
         CASE WHEN NOT (tombstone OR coalesce(envelope AND op = 'd', false)) AND row_j IS NOT NULL
              THEN list_filter(json_keys(row_j), lambda k: NOT starts_with(k, '__')) END AS fields
  FROM v WHERE topic LIKE 'pgsrc.%' OR topic LIKE 'mssrc.%'
),
f AS (SELECT target, arg_min(fields, pos) AS known FROM a WHERE fields IS NOT NULL GROUP BY target),
s AS (SELECT a.target, min(a.pos) AS stop FROM a JOIN f ON a.target = f.target
      WHERE len(list_filter(a.fields, lambda k: NOT list_contains(f.known, k))) > 0 GROUP BY a.target),
r AS (SELECT a.target, a.deleted, row_number() OVER (PARTITION BY a.target, a.key_id ORDER BY a.pos DESC, a.deleted DESC) AS rn
      FROM a LEFT JOIN s ON a.target = s.target WHERE a.pos < coalesce(s.stop, 9223372036854775807))
SELECT target, count(*) AS rows_after, count(*) FILTER (WHERE NOT deleted) AS live_rows FROM r WHERE rn = 1 GROUP BY target""")

PERSON_HISTORY_SQL = _with(f"""
o AS (SELECT DISTINCT ON (key_id, pos) {PERSON_COLS}, pos, tombstone AS gone FROM v WHERE topic = 'pgsrc.public.person'
      ORDER BY key_id, pos, tombstone DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST),
p AS (SELECT *, lag(gone) OVER w AS was_gone, lag(first_name) OVER w AS f, lag(last_name) OVER w AS l, lag(email) OVER w AS e
      FROM o WINDOW w AS (PARTITION BY id ORDER BY pos)),
b AS (SELECT * FROM p WHERE CASE WHEN gone THEN NOT coalesce(was_gone, true) ELSE coalesce(was_gone, true)
      OR first_name IS DISTINCT FROM f OR last_name IS DISTINCT FROM l OR email IS DISTINCT FROM e END),
n AS (SELECT *, lead(pos) OVER (PARTITION BY id ORDER BY pos) AS to_pos FROM b)
SELECT id, first_name, last_name, email, pos AS from_pos, to_pos FROM n WHERE NOT gone""")


def _row(side: str) -> str:
    # Only the compared fields of both tables; those a table lacks are NULL in all of its rows.
    fields = ", ".join([f"json_extract_string(vj, '$.{side}.{c}')" for c in ("dname", "loc", "ename")]
                       + [f"CAST(json_extract_string(vj, '$.{side}.{c}') AS DOUBLE)" for c in ("sal",)]
                       + [f"CASE WHEN topic LIKE '%.emp' THEN CAST(json_extract_string(vj, '$.{side}.deptno') AS DOUBLE) END"])
    return f"CASE WHEN json_type(vj, '$.{side}') = 'OBJECT' THEN row({fields}) END"


LOST_CHANGES_SQL = _with(f"""
o AS (SELECT DISTINCT ON (topic, key_id, pos) topic, key_id, pos, op, {_row('before')} AS b, CASE WHEN op <> 'd' THEN {_row('after')} END AS a
      FROM v WHERE topic LIKE 'mssrc.salesdb.dbo.%' AND envelope AND NOT tombstone),
p AS (SELECT *, lag(a) OVER w AS expected, lag(pos) OVER w AS previous_pos FROM o WINDOW w AS (PARTITION BY topic, key_id ORDER BY pos))
SELECT topic, key_id, pos, op, previous_pos FROM p
WHERE (op IN ('u', 'd') AND b IS DISTINCT FROM expected) OR (op = 'c' AND expected IS NOT NULL)""")

CATCH_UP_REPLICAS_SQL = _with(f"""
o AS (SELECT m.replica_id, {PERSON_COLS}, pos, tombstone AS gone, 0 AS held FROM v, replica_member m WHERE topic = 'pgsrc.public.person'
      UNION ALL
      SELECT replica_id, id, first_name, last_name, email, _pos, _deleted, 1 FROM person_replica
      WHERE replica_id IN (SELECT replica_id FROM replica_member)),
r AS (SELECT *, row_number() OVER (PARTITION BY replica_id, id ORDER BY pos DESC, held DESC, gone DESC) AS rn FROM o)
SELECT replica_id, id, first_name, last_name, email, pos AS _pos FROM r WHERE rn = 1 AND NOT gone""")

ERASE_DELETED_ROWS_SQL = _with("""c AS (
  SELECT *, coalesce(tombstone OR (envelope AND json_extract_string(vj, '$.op') = 'd'), false) AS gone FROM d
  WHERE regexp_full_match(topic, '(pgsrc|mssrc)\\..*') AND reason IS NULL AND key_id IS NOT NULL AND (tombstone OR envelope OR topic LIKE 'pgsrc.%')),
n AS (SELECT topic, key_id, max(pos) AS newest FROM c WHERE gone GROUP BY ALL)
SELECT c.pos, c.topic, c.key, CASE WHEN NOT c.gone THEN c.value END AS value, c.headers, c.arrived_at
FROM c LEFT JOIN n ON n.topic = c.topic AND n.key_id = c.key_id WHERE c.gone OR n.newest IS NULL OR c.pos > n.newest
UNION ALL
SELECT pos, topic, key, value, headers, arrived_at FROM change_log WHERE NOT regexp_full_match(topic, '(pgsrc|mssrc)\\..*')""")

REFETCH_UNREADABLE_PEOPLE_SQL = _with("""u AS (
  SELECT key_id AS id, max(pos) FILTER (reason = 'bad_value') AS pos, max(pos) FILTER (reason IS NULL) AS read_to
  FROM d WHERE topic = 'pgsrc.public.person' AND key_id IS NOT NULL GROUP BY 1)
SELECT u.id, u.pos, s.id IS NULL AS deleted, s.first_name, s.last_name, s.email
FROM u LEFT JOIN person_src s ON s.id = u.id WHERE u.pos > coalesce(u.read_to, -1)""")

FAILOVER_LOSS_SQL = """
WITH x AS (
  SELECT p.replica_id AS primary_id, s.replica_id, a.id, a._pos, a.first_name, a.last_name, a.email,
    CASE WHEN a._deleted THEN CASE WHEN NOT b._deleted THEN 'delete' END
         WHEN b.id IS NULL OR b._deleted THEN 'insert'
         WHEN (a.first_name, a.last_name, a.email) IS DISTINCT FROM (b.first_name, b.last_name, b.email) THEN 'update' END AS change
  FROM replica_member p JOIN replica_member s ON s.group_id = p.group_id AND p.role_desc = 'PRIMARY' AND s.role_desc = 'SECONDARY'
  JOIN person_replica a ON a.replica_id = p.replica_id
  LEFT JOIN person_replica b ON b.replica_id = s.replica_id AND b.id = a.id
  WHERE b.id IS NULL OR a._pos > b._pos)
SELECT primary_id, replica_id, id, change, _pos, first_name, last_name, email FROM x WHERE change IS NOT NULL"""

MISSING_DEPT_SQL = _with(
    _latest("mssrc.salesdb.dbo.emp")
    + f""", emp AS (SELECT {EMP_COLS} FROM latest),
r2 AS (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY pos DESC, (tombstone OR op = 'd') DESC) AS rn FROM v WHERE topic = 'mssrc.salesdb.dbo.dept')
SELECT 'emp' AS table_name, 'deptno' AS column_name, deptno AS missing_id, count(*) AS rows FROM emp
WHERE deptno IS NOT NULL AND deptno NOT IN (SELECT key_id FROM r2 WHERE rn = 1 AND NOT (tombstone OR op = 'd')) GROUP BY ALL"""
)
BROKEN_REFERENCES_SQL = f"""
SELECT 'qa_comments' AS table_name, 'UserId' AS column_name, UserId AS missing_id, count(*) AS rows
FROM qa_comments WHERE UserId NOT IN (SELECT Id FROM qa_users) GROUP BY ALL
UNION ALL SELECT 'qa_votes', 'UserId', UserId, count(*) FROM qa_votes WHERE UserId NOT IN (SELECT Id FROM qa_users) GROUP BY ALL
UNION ALL SELECT 'qa_votes', 'VoteTypeId', VoteTypeId, count(*) FROM qa_votes WHERE VoteTypeId NOT IN (SELECT Id FROM qa_vote_types) GROUP BY ALL
UNION ALL SELECT * FROM ({MISSING_DEPT_SQL})"""

DEPT_PAYROLL_SQL = _with(
    _latest("mssrc.salesdb.dbo.emp")
    + f""", e AS (SELECT deptno, count(*) AS employees, sum(coalesce(sal, 0)) AS payroll FROM (SELECT {EMP_COLS} FROM latest) GROUP BY 1),
r2 AS (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY pos DESC, (tombstone OR op = 'd') DESC) AS rn FROM v WHERE topic = 'mssrc.salesdb.dbo.dept'),
dept AS (SELECT {DEPT_COLS} FROM r2 WHERE rn = 1 AND NOT (tombstone OR op = 'd'))
SELECT coalesce(d.deptno, e.deptno) AS deptno, d.dname, coalesce(e.employees, 0) AS employees, coalesce(e.payroll, 0.0) AS payroll
FROM dept d FULL JOIN e ON e.deptno = d.deptno"""
)

EVOLVE_STOPPED_TARGETS_SQL = _with("""a AS (
  SELECT regexp_extract(topic, '.*\\.([^.]+)', 1) AS target, key_id AS id, json_keys(CAST(key AS JSON))[1] AS key_field, pos, row_j, tombstone OR coalesce(op = 'd' AND envelope, false) AS gone
  FROM v WHERE regexp_full_match(topic, '(pgsrc|mssrc)\\..*')),
f AS (SELECT DISTINCT target, pos, field FROM (SELECT target, pos, key_field, unnest(json_keys(row_j)) AS field FROM a WHERE NOT gone)
      WHERE field NOT LIKE '\\_\\_%' ESCAPE '\\' AND field <> key_field),
one AS (SELECT target, min(pos) AS pos FROM a WHERE NOT gone GROUP BY 1),
known AS (SELECT f.target, f.field FROM f JOIN one ON f.target = one.target AND f.pos = one.pos),
c AS (SELECT DISTINCT target, field FROM f WHERE target IN (SELECT target FROM f ANTI JOIN known ON f.target = known.target AND f.field = known.field)),
r AS (SELECT *, row_number() OVER (PARTITION BY target, id ORDER BY pos DESC, gone DESC) AS rn FROM a)
SELECT r.target, r.id, map_from_entries(list((c.field, json_extract_string(r.row_j, '$.' || c.field)))) AS fields
FROM r JOIN c ON c.target = r.target WHERE r.rn = 1 AND NOT r.gone GROUP BY r.target, r.id""")
