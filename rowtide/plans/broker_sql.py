"""DuckDB SQL stating what the jobs over broker records return, over the input tables as views."""

# Valid records of one topic, each once, with the row's JSON; the highest offset per key is numbered 1.
_LATEST = """
WITH r AS (
  SELECT DISTINCT topic, partition, "offset", try_cast(decode(key) AS JSON) AS k, value IS NULL AS gone,
         CASE WHEN rtrim(decode(value)) LIKE '%}}' THEN try_cast(decode(value) AS JSON) END AS v
  FROM broker_log WHERE topic = '{topic}'
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY "offset" DESC, partition DESC) AS rn
  FROM r WHERE {valid} AND (gone OR coalesce(json_type(v) = 'OBJECT', false))
)
"""


def _integer(field: str) -> str:
    return f"coalesce(json_type(k, '$.{field}') IN ('BIGINT', 'UBIGINT'), false)"


PERSON_ADDRESS_SQL = _LATEST.format(
    topic="app.public.person_address", keys="CAST(k->'$.person_id' AS BIGINT), CAST(k->'$.address_id' AS BIGINT)",
    valid=f"{_integer('person_id')} AND {_integer('address_id')}",
) + """
SELECT CAST(k->'$.person_id' AS BIGINT) AS person_id, CAST(k->'$.address_id' AS BIGINT) AS address_id,
       v->>'$.kind' AS kind, CAST(v->>'$.floor' AS BIGINT) AS floor
FROM n WHERE rn = 1 AND NOT gone"""

DECLARED_ADDRESS_SQL = _LATEST.format(
    topic="app.public.dream_address", keys="CAST(k->'$.id' AS BIGINT)", valid=_integer("id"),
) + """,
a AS (
  SELECT try_cast(k->>'$.id' AS INTEGER) AS id, v->>'$.street_name' AS street_name, v->>'$.street_number' AS street_number,
         v->>'$.street_type' AS street_type, v->>'$.city' AS city, v->>'$.state' AS state, v->>'$.zip' AS zip
  FROM n WHERE rn = 1 AND NOT gone
)
SELECT id, street_name, CAST(street_number AS INTEGER) AS street_number, street_type, city, rpad(state, 2, ' ') AS state,
       CAST(zip AS INTEGER) AS zip
FROM a
WHERE id IS NOT NULL AND length(street_name) <= 500 AND length(street_type) <= 100 AND length(city) <= 100 AND length(state) <= 2
  AND regexp_full_match(street_number, '-?[0-9]+') AND try_cast(street_number AS INTEGER) IS NOT NULL
  AND regexp_full_match(zip, '-?[0-9]+') AND try_cast(zip AS INTEGER) IS NOT NULL"""

CONSUMER_PENDING_SQL = """
WITH r AS (SELECT topic, partition, "offset", min("timestamp") AS ts FROM broker_log GROUP BY ALL)
SELECT c.group_id, c.topic, c.partition, c.committed_offset, max(r."offset") + 1 AS end_offset,
       count(r."offset") FILTER (WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset) AS pending,
       min(r.ts) FILTER (WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset) AS oldest_pending
FROM consumer_offset c LEFT JOIN r ON r.topic = c.topic AND r.partition = c.partition
GROUP BY c.group_id, c.topic, c.partition, c.committed_offset"""
