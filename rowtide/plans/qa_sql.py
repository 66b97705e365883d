"""DuckDB SQL stating what the Q&A, loading and layout jobs return, over the input tables as views."""

COMMENTS_ABOVE_SCORE_SQL = "SELECT Text, CreationDate FROM qa_comments WHERE Score > 10"
COMMENTS_WITH_SCORE_SQL = "SELECT Text, CreationDate FROM qa_comments WHERE Score = 307"
FILTER_EQUALS_SQL = "SELECT * FROM qa_comments WHERE Score = 0 AND UserId = 1"
USERS_IN_BAND_SQL = "SELECT Id, DisplayName, Reputation FROM qa_users WHERE Reputation BETWEEN 100 AND 200"
COMMENTS_WITH_AUTHORS_SQL = """
SELECT c.Text, c.CreationDate, u.DisplayName AS UserName FROM qa_comments c JOIN qa_users u ON c.UserId = u.Id
WHERE c.Score > 10"""
COMMENT_VOTES_SQL = """
SELECT c.Text, c.CreationDate, u.DisplayName AS UserName, t.Name AS VoteName
FROM qa_comments c JOIN qa_users u ON u.Id = c.UserId JOIN qa_votes v ON v.PostId = c.PostId
JOIN qa_vote_types t ON t.Id = v.VoteTypeId"""
COMMENT_VOTES_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS pairs
FROM qa_comments c JOIN qa_users u ON u.Id = c.UserId JOIN qa_votes v ON v.PostId = c.PostId
JOIN qa_vote_types t ON t.Id = v.VoteTypeId"""
SELF_VOTED_COMMENTS_SQL = """
SELECT c.Id AS CommentId, v.Id AS VoteId, c.PostId, c.UserId, v.VoteTypeId
FROM qa_comments c JOIN qa_votes v ON c.PostId = v.PostId AND c.UserId = v.UserId"""
SCORE_DISTRIBUTION_SQL = "SELECT Score, count(Score) AS comments FROM qa_comments GROUP BY Score ORDER BY comments DESC, Score"
SCORE_SKEW_PROFILE_SQL = """
WITH k AS (SELECT Score, count(*) AS comments FROM qa_comments GROUP BY Score),
t AS (SELECT count(*) AS total FROM qa_comments)
SELECT Score, comments, comments / total AS share,
  CASE WHEN comments / total >= 0.5 THEN 'dominant' WHEN comments / total < 0.001 THEN 'rare' ELSE 'middling' END AS class
FROM k, t"""
TOP_COMMENTS_SQL = """
SELECT Id, Score, Text, CreationDate FROM qa_comments ORDER BY Score DESC, CreationDate DESC, Id LIMIT 100"""
NAMES_IN_BANDS_DISTINCT_SQL = """
SELECT DisplayName FROM qa_users WHERE Reputation BETWEEN 100 AND 150
UNION SELECT DisplayName FROM qa_users WHERE Reputation BETWEEN 151 AND 200"""
NAMES_IN_BANDS_ALL_SQL = """
SELECT DisplayName FROM qa_users WHERE Reputation BETWEEN 100 AND 150
UNION ALL SELECT DisplayName FROM qa_users WHERE Reputation BETWEEN 151 AND 200"""
RESULT_DIFF_SQL = """
WITH a AS (""" + NAMES_IN_BANDS_ALL_SQL + """),
l AS (SELECT DisplayName, 1 AS n FROM (SELECT DISTINCT DisplayName FROM a)),
r AS (SELECT DisplayName, count(*) AS n FROM a GROUP BY DisplayName)
SELECT coalesce(l.DisplayName, r.DisplayName) AS DisplayName, CAST(coalesce(l.n, 0) AS BIGINT) AS left_count,
  CAST(coalesce(r.n, 0) AS BIGINT) AS right_count
FROM l FULL OUTER JOIN r ON l.DisplayName IS NOT DISTINCT FROM r.DisplayName
WHERE coalesce(l.n, 0) <> coalesce(r.n, 0)"""
VOTE_TYPE_NAMES_SQL = """
SELECT v.Id, v.PostId, v.VoteTypeId, t.Name AS VoteName FROM qa_votes v LEFT JOIN qa_vote_types t ON t.Id = v.VoteTypeId"""
COLLATED_NAMES_SQL = """
SELECT lower(rtrim(DisplayName)) AS name, count(*) AS users FROM qa_users WHERE DisplayName IS NOT NULL GROUP BY 1"""
DELETE_WHERE_SQL = "SELECT * FROM qa_comments WHERE NOT coalesce(UserId = 1, false)"
COPY_TABLE_AS_SQL = "SELECT * FROM qa_comments WHERE Score > 10"
CLUSTER_COMMENTS_SQL = "SELECT * FROM qa_comments"
COVERING_COPY_SQL = "SELECT Score, UserId, Text, CreationDate FROM qa_comments"
BUCKETED_VOTES_SQL = COMMENT_VOTES_COUNT_SQL

GUID_RE = "'^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$'"
_REASONS = f"""list_sort(list_filter([
    CASE WHEN name_test IS NULL THEN 'name_test_null' END,
    CASE WHEN length(name_test) > 50 THEN 'name_test_too_long' END,
    CASE WHEN desc_test IS NULL THEN 'desc_test_null' END,
    CASE WHEN length(desc_test) > 500 THEN 'desc_test_too_long' END,
    CASE WHEN guid_for_test IS NOT NULL AND NOT regexp_matches(guid_for_test, {GUID_RE}) THEN 'guid_malformed' END,
    CASE WHEN insert_date IS NULL THEN 'insert_date_null' END], lambda x: x IS NOT NULL))"""
CONFORM_REJECTS_SQL = f"""
SELECT source_id, reasons FROM (SELECT id AS source_id, {_REASONS} AS reasons FROM initial_test_bkp) WHERE len(reasons) > 0"""
LOAD_INITIAL_TEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id, name_test NULLS FIRST, desc_test NULLS FIRST, guid_for_test NULLS FIRST, insert_date NULLS FIRST) AS INTEGER) AS id, name_test, desc_test, guid_for_test, insert_date
FROM (SELECT *, {_REASONS} AS reasons FROM initial_test_bkp) WHERE len(reasons) = 0"""
RESUME_INITIAL_LOAD_SQL = f"""
WITH s AS (
  SELECT id AS source_id, name_test, desc_test, guid_for_test, insert_date,
         row_number() OVER (PARTITION BY name_test, desc_test, guid_for_test, insert_date ORDER BY id) AS n
  FROM (SELECT *, {_REASONS} AS reasons FROM initial_test_bkp) WHERE len(reasons) = 0
),
t AS (SELECT name_test, desc_test, guid_for_test, insert_date, count(*) AS m FROM initial_test GROUP BY ALL)
SELECT CAST((SELECT coalesce(max(id), 0) FROM initial_test)
            + row_number() OVER (ORDER BY s.source_id, s.name_test, s.desc_test, s.guid_for_test NULLS FIRST, s.insert_date) AS INTEGER) AS id,
       s.name_test, s.desc_test, s.guid_for_test, s.insert_date
FROM s LEFT JOIN t ON s.name_test = t.name_test AND s.desc_test = t.desc_test AND s.insert_date = t.insert_date
     AND s.guid_for_test IS NOT DISTINCT FROM t.guid_for_test
WHERE s.n > coalesce(t.m, 0)"""
KEY_VIOLATIONS_SQL = """
SELECT id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS rows
FROM initial_test_bkp GROUP BY id HAVING id IS NULL OR count(*) > 1"""
INSERT_IF_ABSENT_SQL = """
SELECT id, first_name, last_name, email, updated_at FROM person_prev
UNION ALL SELECT id, first_name, last_name, email, updated_at FROM person_src WHERE id NOT IN (SELECT id FROM person_prev)"""
UPDATE_WHERE_SQL = """
SELECT id, first_name, last_name, CASE WHEN id = 8 THEN 'changed.8@mailbox.test' ELSE email END AS email, updated_at
FROM person_src"""
INSERT_WITH_IDENTITY_SQL = """
WITH m AS (SELECT max(id) AS m FROM (SELECT id FROM person_src UNION ALL SELECT id FROM person_prev))
SELECT m + n AS id, f AS first_name, l AS last_name, e AS email
FROM m, (VALUES (1, 'Ilsa', 'Varden', 'ilsa.varden@letters.test'), (2, 'Ilsa', 'Varden', 'ilsa.varden@letters.test'),
                (3, 'Oren', 'Tal ', 'oren.tal@corp.example')) AS t(n, f, l, e)"""
PROBE_TABLE_SQL = "SELECT * FROM initial_test_bkp WHERE 1 = 2"
POST_ACTIVITY_SQL = """
SELECT PostId, coalesce(comments, 0) AS comments, coalesce(commenters, 0) AS commenters, CAST(coalesce(comment_score, 0) AS BIGINT) AS comment_score,
       coalesce(votes, 0) AS votes, coalesce(up_votes, 0) AS up_votes, coalesce(down_votes, 0) AS down_votes
FROM (SELECT PostId, count(*) AS comments, count(DISTINCT UserId) AS commenters, sum(Score) AS comment_score FROM qa_comments GROUP BY 1)
FULL JOIN (SELECT PostId, count(*) AS votes, count(*) FILTER (t.Name = 'UpVote') AS up_votes, count(*) FILTER (t.Name = 'DownVote') AS down_votes
           FROM qa_votes v LEFT JOIN qa_vote_types t ON t.Id = v.VoteTypeId GROUP BY 1) USING (PostId)"""
REPEATED_PEOPLE_SQL = """
SELECT id, keep_id FROM (
  SELECT id, min(id) OVER (PARTITION BY lower(rtrim(first_name)), lower(rtrim(last_name)), lower(rtrim(email))) AS keep_id FROM person_src)
WHERE id <> keep_id"""
