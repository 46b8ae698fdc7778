"""DuckDB SQL stating what several queries return, over the tables registered as views by name.

The tests run each statement next to its Spark query and compare the rows.
"""

# Latest version of each tags*.txt path, its item id and its lines (CRLF, LF or CR; only an empty
# piece after the final line end dropped).
TAG_LINES_CTE = r"""
tf AS (
  SELECT path, modification_time, content,
         substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 5) AS item_id
  FROM tag_files
  WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^tags.*\.txt$')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
),
tl AS (
  -- bytes as space-separated hex tokens; line ends then match whole bytes only
  SELECT item_id, path,
         CASE WHEN a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS lines
  FROM (
    SELECT item_id, path,
           string_split(replace(replace(replace(regexp_replace(hex(content), '(..)', '\1 ', 'g'),
                        '0D 0A ', '|'), '0A ', '|'), '0D ', '|'), '|') AS a
    FROM tf
  )
),
tags AS (
  SELECT item_id, path, pos, unhex(replace(piece, ' ', '')) AS tag
  FROM (SELECT item_id, path, unnest(generate_series(0, len(lines) - 1)) AS pos, unnest(lines) AS piece FROM tl)
),
counts AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
vocab AS (
  SELECT (row_number() OVER (ORDER BY n DESC, tag) - 1)::INTEGER AS tag_id, tag, n
  FROM counts QUALIFY tag_id < 1000
)
"""

# Current valid score per item and its top five (score desc, then higher id first).
TOP5_CTE = r"""
cs AS (
  SELECT * FROM class_scores
  WHERE probabilities IS NOT NULL AND len(probabilities) = 1008
    AND list_bool_and(list_transform(probabilities, lambda x: x IS NOT NULL AND NOT isnan(x)))
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY scored_at DESC, model DESC) = 1
),
cat_scores AS (
  SELECT item_id, unnest(generate_series(0, 1007))::INTEGER AS category_id, unnest(probabilities)::DOUBLE AS score FROM cs
),
top5 AS (
  SELECT item_id, category_id, score,
         row_number() OVER (PARTITION BY item_id ORDER BY score DESC, category_id DESC)::INTEGER AS rank
  FROM cat_scores QUALIFY rank <= 5
)
"""

# Scored items: a latest im*.jpg photo, a tag file with a vocabulary tag, and a current score.
SCORED_CTE = r"""
photos AS (
  SELECT DISTINCT substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 3) AS item_id, path
  FROM photo_files WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^im.*\.jpg$')
),
known AS (
  SELECT t.item_id, t.path, t.pos, v.tag_id FROM tags t JOIN vocab v ON t.tag = v.tag
),
scored_tags AS (
  SELECT k.item_id, k.pos, k.tag_id FROM known k
  WHERE k.item_id IN (SELECT item_id FROM photos) AND k.item_id IN (SELECT item_id FROM cs)
),
tag_pos AS (
  SELECT item_id, tag_id, (row_number() OVER (PARTITION BY item_id ORDER BY pos) - 1)::INTEGER AS tag_pos
  FROM scored_tags
),
pairs AS (
  SELECT p.item_id, p.tag_pos, p.tag_id, t.category_id, t.score
  FROM tag_pos p JOIN top5 t ON p.item_id = t.item_id
)
"""

TAG_COUNTS = "WITH" + TAG_LINES_CTE + "SELECT coalesce(try(decode(tag)), replace(decode(tag, 'replace'), '?', chr(65533))) AS tag, n FROM counts"

TAG_VOCABULARY = "WITH" + TAG_LINES_CTE + "SELECT tag_id, coalesce(try(decode(tag)), replace(decode(tag, 'replace'), '?', chr(65533))) AS tag, n FROM vocab"

EXPLODE_TAGS = "WITH" + TAG_LINES_CTE + "SELECT item_id, pos::INTEGER AS pos, coalesce(try(decode(tag)), replace(decode(tag, 'replace'), '?', chr(65533))) AS tag FROM tags"

ENCODE_TAGS = "WITH" + TAG_LINES_CTE + r"""
SELECT tl.item_id,
       coalesce((SELECT list(v.tag_id ORDER BY t.pos) FROM tags t JOIN vocab v ON t.tag = v.tag
                 WHERE t.path = tl.path), []::INTEGER[]) AS tag_ids
FROM tl
"""

TAG_RANK_FREQUENCY = "WITH" + TAG_LINES_CTE + r"""
SELECT tag_id AS rank, coalesce(try(decode(tag)), replace(decode(tag, 'replace'), '?', chr(65533))) AS tag, n, n / (SELECT sum(n) FROM counts)::DOUBLE AS share FROM vocab
"""

ITEM_ID_FROM_PATH = r"""
SELECT DISTINCT 'photo' AS kind, path, substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 3) AS item_id
FROM photo_files
UNION ALL
SELECT DISTINCT 'tags' AS kind, path, substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 5) AS item_id
FROM tag_files
"""

EXPLODE_PREDICTIONS = "WITH" + TOP5_CTE + "SELECT item_id, rank, category_id, score FROM top5"

LATEST_SCORES = "WITH" + TOP5_CTE + r"""
, runs AS (
  SELECT item_id, count(DISTINCT (model, scored_at)) AS n_runs FROM class_scores
  WHERE probabilities IS NOT NULL AND len(probabilities) = 1008
    AND list_bool_and(list_transform(probabilities, lambda x: x IS NOT NULL AND NOT isnan(x)))
  GROUP BY item_id
)
SELECT cs.item_id, cs.model, cs.scored_at AT TIME ZONE 'UTC' AS scored_at, t.category_id AS top1, t.score AS top1_score, r.n_runs
FROM cs JOIN top5 t ON cs.item_id = t.item_id AND t.rank = 1 JOIN runs r ON r.item_id = cs.item_id
"""

TAG_CATEGORY_PAIRS = "WITH" + TAG_LINES_CTE + "," + TOP5_CTE + "," + SCORED_CTE + r"""
SELECT item_id, tag_pos, tag_id, category_id, score FROM pairs
"""

CONFIDENT_PAIRS = TAG_CATEGORY_PAIRS + " WHERE score > 0.5"

FREQUENT_CATEGORIES = "WITH" + TAG_LINES_CTE + "," + TOP5_CTE + "," + SCORED_CTE + r"""
SELECT category_id, count(*) AS n FROM top5
WHERE item_id IN (SELECT item_id FROM scored_tags)
GROUP BY category_id HAVING count(*) > 3
"""

CATEGORY_TAGS_COUNTS = "WITH" + TAG_LINES_CTE + "," + TOP5_CTE + "," + SCORED_CTE + r"""
SELECT category_id, count(*) AS n_pairs FROM pairs WHERE score > 0.5 GROUP BY category_id HAVING count(*) > 1
"""

TAG_CATEGORIES_COUNTS = "WITH" + TAG_LINES_CTE + "," + TOP5_CTE + "," + SCORED_CTE + r"""
SELECT tag_id, count(*) AS n_pairs FROM pairs WHERE score > 0.2 GROUP BY tag_id HAVING count(*) > 1
"""

TAG_COOCCURRENCE = "WITH" + TAG_LINES_CTE + r"""
, sets AS (SELECT DISTINCT t.path, v.tag_id FROM tags t JOIN vocab v ON t.tag = v.tag)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS n_items
FROM sets a JOIN sets b ON a.path = b.path AND a.tag_id < b.tag_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

PHOTO_VOLUME_DAILY = r"""
WITH d AS (SELECT DISTINCT ON (path, modification_time) * FROM photo_files)
SELECT (date_trunc('day', modification_time AT TIME ZONE 'UTC'))::DATE AS day,
       count(*) AS n_files, sum(length) AS bytes,
       sum((length = 0)::BIGINT) AS n_empty,
       sum((length > 0 AND substr(hex(content), 1, 6) <> 'FFD8FF')::BIGINT) AS n_not_jpeg
FROM d GROUP BY 1
"""

CATEGORY_SCORE_HISTOGRAM = "WITH" + TOP5_CTE + r"""
SELECT category_id, least(floor(score * 10), 9)::INTEGER AS bin, count(*) AS n, avg(score) AS mean_score
FROM top5 GROUP BY 1, 2
"""

SYNSET_NAMES = r"""
SELECT split_part(line, chr(9), 1) AS synset, arg_max(substr(line, strpos(line, chr(9)) + 1), line_no) AS name
FROM synset_lines WHERE regexp_matches(line, '^n[0-9]+\t.+') GROUP BY 1
"""

CLASS_SYNSETS = r"""
WITH parsed AS (
  SELECT line_no,
         CASE WHEN starts_with(line, '  target_class: ') THEN TRY_CAST(trim(substr(line, 17)) AS INTEGER) END AS set_id,
         CASE WHEN starts_with(line, '  target_class_string: ') THEN substr(line, 24) END AS raw
  FROM class_map_lines
),
cur AS (
  SELECT line_no, raw, last_value(set_id IGNORE NULLS) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS category_id
  FROM parsed
)
SELECT category_id, arg_max(substr(raw, 2, length(raw) - 2), line_no) AS synset
FROM cur WHERE raw IS NOT NULL AND category_id IS NOT NULL GROUP BY category_id
"""

CLASS_NAMES = "WITH cs AS (" + CLASS_SYNSETS + "), sn AS (" + SYNSET_NAMES + r""")
SELECT cs.category_id, sn.name FROM cs JOIN sn ON cs.synset = sn.synset
"""

ORPHAN_REPORT = r"""
WITH p AS (SELECT DISTINCT substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 3) AS item_id FROM photo_files
           WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^im.*\.jpg$')),
     t AS (SELECT DISTINCT substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 5) AS item_id FROM tag_files
           WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^tags.*\.txt$')),
     s AS (SELECT DISTINCT item_id FROM class_scores
           WHERE probabilities IS NOT NULL AND len(probabilities) = 1008
             AND list_bool_and(list_transform(probabilities, lambda x: x IS NOT NULL AND NOT isnan(x)))),
     ids AS (SELECT item_id FROM p UNION SELECT item_id FROM t UNION SELECT item_id FROM s)
SELECT ids.item_id,
       ids.item_id IN (SELECT item_id FROM p) AS has_photo,
       ids.item_id IN (SELECT item_id FROM t) AS has_tags,
       ids.item_id IN (SELECT item_id FROM s) AS has_score
FROM ids
WHERE NOT (has_photo AND has_tags AND has_score)
"""

# Tag text for display: valid UTF-8 as is; invalid bytes shown as U+FFFD, as Spark's strings show them.
TAG_TEXT = "coalesce(try(decode({0})), replace(decode({0}, 'replace'), '?', chr(65533)))"

# Encoded tag lists per latest tag file, latest photos, scored items and their observations.
ITEMS_CTE = r"""
enc AS (
  SELECT tl.item_id, tl.path,
         coalesce((SELECT list(v.tag_id ORDER BY t.pos) FROM tags t JOIN vocab v ON t.tag = v.tag
                   WHERE t.path = tl.path), []::INTEGER[]) AS tag_ids
  FROM tl
),
photo_versions AS (
  SELECT path, modification_time, length, content,
         substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 3) AS item_id
  FROM photo_files WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^im.*\.jpg$')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
),
joined AS (
  SELECT p.item_id, p.path, p.length, p.modification_time, e.tag_ids
  FROM photo_versions p JOIN enc e ON p.item_id = e.item_id
),
scored AS (
  SELECT j.item_id, j.path, j.modification_time, j.tag_ids FROM joined j
  WHERE len(j.tag_ids) > 0 AND j.item_id IN (SELECT item_id FROM cs)
),
obs AS (
  SELECT s.item_id, t.category_id, t.score, t.rank,
         list_sort(list_distinct(s.tag_ids)) AS indices
  FROM scored s JOIN top5 t ON s.item_id = t.item_id
)
"""

_ALL = "WITH" + TAG_LINES_CTE + "," + TOP5_CTE + "," + ITEMS_CTE

NAME_PREDICTIONS = "WITH" + TOP5_CTE + ", cn AS (" + CLASS_NAMES + r""")
SELECT t.item_id, t.rank, t.category_id, t.score, coalesce(cn.name, '') AS name
FROM top5 t LEFT JOIN cn ON t.category_id = cn.category_id
"""

JOIN_IMAGES_TAGS = _ALL + "SELECT item_id, path, length, tag_ids FROM joined"

FILTER_TAGGED = _ALL + "SELECT item_id, path, length, tag_ids FROM joined WHERE len(tag_ids) > 0"

SPARSE_OBSERVATIONS = _ALL + r"""
SELECT item_id, category_id, score, 1000 AS size, indices, list_transform(indices, lambda x: score) AS "values" FROM obs
"""

ONE_VS_REST_LABELS = _ALL + r"""
SELECT g.target, o.item_id, o.category_id, (o.category_id = g.target)::DOUBLE AS label
FROM obs o CROSS JOIN (VALUES (330), (364)) g(target)
"""

TRAIN_TEST_SPLIT = _ALL + r"""
, u AS (
  SELECT item_id, category_id,
         ('0x' || substr(md5('42:' || item_id || ':' || category_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u
  FROM obs
)
SELECT item_id, category_id, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS part FROM u
"""

LEAK_FREE_SPLIT = _ALL + r"""
, n AS (SELECT item_id, count(*) AS n_rows FROM obs GROUP BY item_id)
SELECT item_id,
       CASE WHEN ('0x' || substr(md5('42:' || item_id), 1, 8))::UBIGINT / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS part,
       n_rows
FROM n
"""

# Areas of the observations' scores per target, from cumulative counts over distinct scores.
_AREAS = _ALL + r"""
, lab AS (SELECT g.target, o.score, (o.category_id = g.target)::INTEGER AS y FROM obs o CROSS JOIN (VALUES (330), (364)) g(target)),
cnt AS (SELECT target, score, sum(y) AS pos, sum(1 - y) AS neg FROM lab GROUP BY 1, 2),
cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM cnt
  WINDOW w AS (PARTITION BY target ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
),
agg AS (
  SELECT target, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
         sum(neg * (tp - pos / 2.0)) AS roc,
         sum(pos * (tp / (tp + fp) + CASE WHEN tp - pos + fp - neg = 0 THEN tp / (tp + fp)
                                          ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2.0) AS pr
  FROM cum GROUP BY 1
)
"""

AREA_UNDER_ROC = _AREAS + r"""
SELECT target, n_pos, n_neg, CASE WHEN n_pos = 0 THEN 0.0 WHEN n_neg = 0 THEN 1.0 ELSE roc / (n_pos * n_neg) END AS area_under_roc FROM agg
"""

AREA_UNDER_PR = _AREAS + r"""
SELECT target, n_pos, n_neg, CASE WHEN n_pos = 0 THEN 0.0 WHEN n_neg = 0 THEN 1.0 ELSE pr / n_pos END AS area_under_pr FROM agg
"""

TAGS_PER_PHOTO_STATS = "WITH" + TAG_LINES_CTE + r"""
, per_file AS (
  SELECT tl.path, len(tl.lines) AS n_tags,
         (SELECT count(*) FROM tags t JOIN vocab v ON t.tag = v.tag WHERE t.path = tl.path) AS n_known
  FROM tl
)
SELECT n_tags::INTEGER AS n_tags, count(*) AS n_files, avg(n_known) AS avg_known FROM per_file GROUP BY 1
"""

TOP_TAGS_PER_CATEGORY = "WITH" + TAG_LINES_CTE + "," + TOP5_CTE + "," + SCORED_CTE + r"""
, c AS (SELECT category_id, tag_id, count(*) AS n_pairs FROM pairs WHERE score > 0.5 GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY n_pairs DESC, tag_id)::INTEGER AS rank FROM c
  QUALIFY rank <= 10
)
SELECT r.category_id, r.rank, r.tag_id, """ + TAG_TEXT.format("v.tag") + r""" AS tag, r.n_pairs
FROM r JOIN vocab v ON r.tag_id = v.tag_id
"""

TAG_SPECIFICITY = "WITH" + TAG_LINES_CTE + "," + TOP5_CTE + "," + SCORED_CTE + r"""
, c AS (SELECT tag_id, category_id, count(*) AS c FROM pairs WHERE score > 0.2 GROUP BY 1, 2),
t AS (SELECT tag_id, sum(c) AS total FROM c GROUP BY 1)
SELECT c.tag_id, max(t.total)::BIGINT AS n_pairs, count(*) AS n_categories,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE -sum(c.c / t.total * ln(c.c / t.total)) END AS entropy,
       arg_max(c.category_id, c.c * 10000 - c.category_id)::INTEGER AS top_category
FROM c JOIN t ON c.tag_id = t.tag_id GROUP BY c.tag_id
"""

CATEGORY_COOCCURRENCE = "WITH" + TOP5_CTE + r"""
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS n_items,
       sum((a.score > 0.2 AND b.score > 0.2)::BIGINT) AS both_confident
FROM top5 a JOIN top5 b ON a.item_id = b.item_id AND a.category_id < b.category_id
GROUP BY 1, 2
"""

TAG_CATEGORY_LIFT = _ALL + r"""
, it AS (SELECT DISTINCT item_id, unnest(tag_ids) AS tag_id FROM scored),
ic AS (SELECT DISTINCT item_id, category_id FROM obs WHERE score > 0.5),
n AS (SELECT count(*) AS n FROM scored),
nt AS (SELECT tag_id, count(*) AS n_t FROM it GROUP BY 1),
nc AS (SELECT category_id, count(*) AS n_c FROM ic GROUP BY 1),
ntc AS (SELECT it.tag_id, ic.category_id, count(*) AS n_tc FROM it JOIN ic ON it.item_id = ic.item_id GROUP BY 1, 2)
SELECT ntc.tag_id, ntc.category_id, n_tc, n_t, n_c, n_tc / n_t AS confidence, n_tc * n.n / (n_t * n_c) AS lift
FROM ntc JOIN nt ON ntc.tag_id = nt.tag_id JOIN nc ON ntc.category_id = nc.category_id CROSS JOIN n
WHERE n_tc >= 2
"""

PHOTOS_PER_CATEGORY_DAILY = _ALL + r"""
SELECT (s.modification_time AT TIME ZONE 'UTC')::DATE AS day, t.category_id, count(*) AS n
FROM scored s JOIN top5 t ON s.item_id = t.item_id AND t.rank = 1 GROUP BY 1, 2
"""

DUPLICATE_PHOTO_CONTENT = r"""
WITH p AS (
  SELECT path, length, content FROM photo_files WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^im.*\.jpg$')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
)
SELECT sha256(content) AS sha256, length, count(*) AS n_paths, min(path) AS first_path, max(path) AS last_path
FROM p WHERE length > 0 GROUP BY content, length HAVING count(*) >= 2
"""

SCORE_VALIDATION = r"""
SELECT item_id, model, scored_at AT TIME ZONE 'UTC' AS scored_at, any_value(len(probabilities))::INTEGER AS n_values,
       any_value(CASE WHEN probabilities IS NULL THEN 'null_array'
                      WHEN len(probabilities) <> 1008 THEN 'wrong_length'
                      WHEN list_bool_or(list_transform(probabilities, lambda x: x IS NULL)) THEN 'null_value'
                      WHEN list_bool_or(list_transform(probabilities, lambda x: isnan(x))) THEN 'nan_value' END) AS reason,
       any_value(CASE WHEN probabilities IS NOT NULL AND len(probabilities) = 1008
                       AND list_bool_and(list_transform(probabilities, lambda x: x IS NOT NULL AND NOT isnan(x)))
                      THEN list_sum(list_transform(probabilities, lambda x: x::DOUBLE)) END) AS total,
       count(*) AS duplicate_rows
FROM class_scores GROUP BY item_id, model, class_scores.scored_at
"""

SCORE_UPSERT = "WITH" + TOP5_CTE + r"""
SELECT cs.item_id, cs.model, cs.scored_at AT TIME ZONE 'UTC' AS scored_at, t.category_id AS top1, t.score AS top1_score
FROM cs JOIN top5 t ON cs.item_id = t.item_id AND t.rank = 1
"""

TAG_ZIPF_FIT = "WITH" + TAG_LINES_CTE + r"""
SELECT -regr_slope(ln(n), ln(tag_id + 1)) AS exponent, regr_intercept(ln(n), ln(tag_id + 1)) AS intercept,
       regr_r2(ln(n), ln(tag_id + 1)) AS r2, count(*) AS n_points
FROM vocab
"""

STRATIFIED_SAMPLE_BY_CATEGORY = _ALL + r"""
, s AS (
  SELECT o.item_id, o.category_id, ('0x' || substr(md5('42:' || o.item_id), 1, 8))::UBIGINT / 4294967296.0 AS u
  FROM obs o WHERE o.rank = 1
),
lowest AS (SELECT category_id, min(u) AS mu FROM s GROUP BY 1)
SELECT s.item_id, s.category_id, s.u FROM s JOIN lowest l ON s.category_id = l.category_id
WHERE s.u < 0.1 OR (l.mu >= 0.1 AND s.u = l.mu)
"""

MONTHLY_VOCABULARY_DRIFT = "WITH" + TAG_LINES_CTE + r"""
, lines AS (
  SELECT date_trunc('month', tf.modification_time AT TIME ZONE 'UTC')::DATE AS month, t.tag
  FROM tags t JOIN tf ON t.path = tf.path
),
c AS (SELECT month, tag, count(*) AS n FROM lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, tag)::INTEGER AS rank FROM c)
SELECT a.month, """ + TAG_TEXT.format("a.tag") + r""" AS tag, a.rank, a.n, b.rank AS prev_rank
FROM r a LEFT JOIN r b ON b.month = a.month - INTERVAL 1 MONTH AND b.tag = a.tag
WHERE a.rank <= 100
"""

# Lines of every distinct tags*.txt delivery (not only the latest), with the delivery's time.
_DELIVERY_LINES = r"""
d AS (
  SELECT DISTINCT ON (path, modification_time) path, modification_time, content,
         substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 5) AS item_id
  FROM tag_files WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^tags.*\.txt$')
),
dl AS (
  SELECT path, modification_time, item_id,
         CASE WHEN a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS lines
  FROM (
    SELECT path, modification_time, item_id,
           string_split(replace(replace(replace(regexp_replace(hex(content), '(..)', '\1 ', 'g'),
                        '0D 0A ', '|'), '0A ', '|'), '0D ', '|'), '|') AS a
    FROM d
  )
),
dtags AS (
  SELECT path, modification_time, item_id, pos, unhex(replace(piece, ' ', '')) AS tag
  FROM (SELECT path, modification_time, item_id, unnest(generate_series(0, len(lines) - 1)) AS pos,
               unnest(lines) AS piece FROM dl)
)
"""

STREAMING_DAILY_TAG_COUNTS = "WITH" + _DELIVERY_LINES + r"""
SELECT (modification_time AT TIME ZONE 'UTC')::DATE AS day, """ + TAG_TEXT.format("tag") + r""" AS tag, count(*) AS n
FROM dtags GROUP BY 1, tag
"""

NEW_TAGS_BY_MONTH = "WITH" + _DELIVERY_LINES + r"""
, first AS (SELECT tag, min(modification_time) AS first_seen FROM dtags GROUP BY tag),
m AS (SELECT date_trunc('month', first_seen AT TIME ZONE 'UTC')::DATE AS month, count(*) AS n_new FROM first GROUP BY 1)
SELECT month, n_new, sum(n_new) OVER (ORDER BY month)::BIGINT AS n_total FROM m
"""

TAG_FILE_UPSERT = "WITH" + _DELIVERY_LINES + r"""
, latest AS (SELECT * FROM dl QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY modification_time DESC) = 1)
SELECT item_id, modification_time AT TIME ZONE 'UTC' AS modification_time,
       list_transform(lines, lambda p: """ + TAG_TEXT.format("unhex(replace(p, ' ', ''))") + r""") AS tags
FROM latest
"""

STREAMING_TAG_INGEST = "WITH" + _DELIVERY_LINES + r"""
SELECT item_id, pos::INTEGER AS pos, """ + TAG_TEXT.format("tag") + r""" AS tag
FROM dtags WHERE (path, modification_time) IN (
  SELECT (path, modification_time) FROM d QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY modification_time DESC) = 1)
"""

STREAMING_HOURLY_CATEGORY_COUNTS = r"""
WITH v AS (
  SELECT DISTINCT ON (item_id, model, scored_at) item_id, model, scored_at, probabilities FROM class_scores
  WHERE probabilities IS NOT NULL AND len(probabilities) = 1008
    AND list_bool_and(list_transform(probabilities, lambda x: x IS NOT NULL AND NOT isnan(x)))
),
c AS (SELECT item_id, model, scored_at, unnest(generate_series(0, 1007))::INTEGER AS category_id,
             unnest(probabilities) AS score FROM v),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY item_id, model, scored_at ORDER BY score DESC, category_id DESC) = 1)
SELECT date_trunc('hour', scored_at AT TIME ZONE 'UTC') AS hour, model, category_id AS top1, count(*) AS n FROM t GROUP BY 1, 2, 3
"""

STREAMING_CONFIDENT_PAIRS = CONFIDENT_PAIRS

APPROX_TAG_HEAVY_HITTERS = "WITH" + TAG_LINES_CTE + r"""
SELECT """ + TAG_TEXT.format("tag") + r""" AS tag, n AS est_n FROM counts WHERE n >= 0.001 * (SELECT sum(n) FROM counts)
"""

PHOTO_INGEST_VALIDATION = r"""
WITH d AS (SELECT DISTINCT ON (path, modification_time) * FROM photo_files),
n AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS base,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^im([^.]*)', 1) AS id_part,
         max(modification_time) OVER (PARTITION BY path) AS latest
  FROM d
),
c AS (
  SELECT *, starts_with(base, 'im') AND ends_with(base, '.jpg') AND regexp_matches(id_part, '^[0-9]+$') AS good FROM n
)
SELECT path, modification_time AT TIME ZONE 'UTC' AS modification_time, CASE WHEN good THEN id_part END AS item_id, length, sha256(content) AS sha256,
       CASE WHEN NOT good THEN 'bad_name' WHEN length = 0 THEN 'empty'
            WHEN substr(hex(content), 1, 6) <> 'FFD8FF' THEN 'not_jpeg'
            WHEN modification_time < latest THEN 'superseded' END AS reason
FROM c
"""

MODEL_VERSION_AGREEMENT = r"""
WITH v AS (
  SELECT * FROM class_scores
  WHERE model IN ('clf-v3', 'clf-v4') AND probabilities IS NOT NULL AND len(probabilities) = 1008
    AND list_bool_and(list_transform(probabilities, lambda x: x IS NOT NULL AND NOT isnan(x)))
  QUALIFY row_number() OVER (PARTITION BY item_id, model ORDER BY scored_at DESC) = 1
),
c AS (SELECT item_id, model, unnest(generate_series(0, 1007))::INTEGER AS category_id,
             unnest(probabilities)::DOUBLE AS score FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id, model ORDER BY score DESC, category_id DESC) AS rank FROM c),
a AS (SELECT * FROM r WHERE model = 'clf-v3'),
b AS (SELECT * FROM r WHERE model = 'clf-v4')
SELECT a.item_id,
       max(CASE WHEN a.rank = 1 THEN a.category_id END) AS top1_v3,
       max(CASE WHEN b.rank = 1 THEN b.category_id END) AS top1_v4,
       max(CASE WHEN a.rank = 1 THEN a.category_id END) = max(CASE WHEN b.rank = 1 THEN b.category_id END) AS same_top1,
       (SELECT count(*) FROM a a2 JOIN b b2 ON a2.item_id = b2.item_id AND a2.category_id = b2.category_id
         WHERE a2.item_id = a.item_id AND a2.rank <= 5 AND b2.rank <= 5)::INTEGER AS overlap,
       sum(abs(a.score - b.score)) AS l1
FROM a JOIN b ON a.item_id = b.item_id AND a.category_id = b.category_id
GROUP BY a.item_id
"""

EVERYTHING = "WITH" + TAG_LINES_CTE + "," + TOP5_CTE + "," + SCORED_CTE + "," + ITEMS_CTE

DENSE_OBSERVATIONS = _ALL + r"""
SELECT item_id, category_id, list_transform(range(1000), lambda i: CASE WHEN list_contains(indices, i) THEN score ELSE 0.0 END) AS features
FROM obs
"""

LABEL_LOOKUP_LOAD = "WITH cs AS (" + CLASS_SYNSETS + "), sn AS (" + SYNSET_NAMES + r""")
SELECT cs.category_id, cs.synset, sn.name FROM cs JOIN sn ON cs.synset = sn.synset
"""

EXPORT_ASSOCIATION_LISTS = EVERYTHING + ", cn AS (" + CLASS_NAMES + r""")
SELECT 'category_to_tags' AS direction, p.category_id AS key, coalesce(cn.name, '') AS label, count(*) AS n_pairs
FROM pairs p LEFT JOIN cn ON p.category_id = cn.category_id
WHERE p.score > 0.5 GROUP BY p.category_id, cn.name HAVING count(*) > 1
UNION ALL
SELECT 'tag_to_categories', p.tag_id, """ + TAG_TEXT.format("v.tag") + r""", count(*)
FROM pairs p JOIN vocab v ON p.tag_id = v.tag_id
WHERE p.score > 0.2 GROUP BY p.tag_id, v.tag HAVING count(*) > 1
"""

TAG_COOCCURRENCE_COMPONENTS = "WITH RECURSIVE" + TAG_LINES_CTE + r"""
, sets AS (SELECT DISTINCT t.path, v.tag_id FROM tags t JOIN vocab v ON t.tag = v.tag),
pairs AS (
  SELECT a.tag_id AS a, b.tag_id AS b FROM sets a JOIN sets b ON a.path = b.path AND a.tag_id < b.tag_id
  GROUP BY 1, 2 HAVING count(*) >= 2
),
e AS (SELECT a AS src, b AS dst FROM pairs UNION SELECT b, a FROM pairs),
reach(node, other) AS (SELECT src, src FROM e UNION SELECT e.dst, r.other FROM reach r JOIN e ON r.node = e.src),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS tag_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

TAG_SUGGESTIONS = EVERYTHING + r"""
, conf AS (SELECT * FROM pairs WHERE score > 0.5),
listed AS (SELECT category_id FROM conf GROUP BY 1 HAVING count(*) > 1),
w AS (SELECT category_id, tag_id, count(*) AS w FROM conf WHERE category_id IN (SELECT category_id FROM listed) GROUP BY 1, 2),
ic AS (SELECT t.item_id, t.category_id, t.score, s.tag_ids FROM top5 t JOIN scored s ON t.item_id = s.item_id WHERE t.score > 0.5),
cand AS (
  SELECT ic.item_id, w.tag_id, sum(ic.score * w.w) AS score FROM ic JOIN w ON ic.category_id = w.category_id
  WHERE NOT list_contains(ic.tag_ids, w.tag_id) GROUP BY 1, 2
)
SELECT item_id, rank, tag_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, tag_id)::INTEGER AS rank FROM cand
) WHERE rank <= 5
"""

CATEGORY_FROM_TAGS = EVERYTHING + r"""
, tc AS (
  SELECT tag_id, category_id, score FROM pairs
  WHERE score > 0.2 AND tag_id IN (SELECT tag_id FROM pairs WHERE score > 0.2 GROUP BY 1 HAVING count(*) > 1)
),
v AS (SELECT tag_id, category_id, sum(score) AS v FROM tc GROUP BY 1, 2),
occ AS (SELECT item_id, unnest(tag_ids) AS tag_id FROM enc WHERE len(tag_ids) > 0),
tot AS (SELECT o.item_id, v.category_id, sum(v.v) AS votes FROM occ o JOIN v ON o.tag_id = v.tag_id GROUP BY 1, 2),
best AS (SELECT * FROM tot QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY votes DESC, category_id) = 1)
SELECT b.item_id, b.category_id AS guessed, b.votes, t.category_id AS actual_top1
FROM best b LEFT JOIN top5 t ON b.item_id = t.item_id AND t.rank = 1
"""

SCAN_IMAGES = r"""
SELECT path, content FROM photo_files WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^im.*\.jpg$')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
"""

# The stand-in model of the inference check: value b is the share of the content's bytes equal to b.
BATCH_INFERENCE_BYTE_HISTOGRAM = _ALL + r"""
, tagged AS (SELECT j.item_id, j.path, p.content FROM joined j JOIN photo_versions p ON j.path = p.path WHERE len(j.tag_ids) > 0),
tok AS (
  SELECT path, unnest(string_split(trim(regexp_replace(hex(content), '(..)', '\1 ', 'g')), ' ')) AS b
  FROM tagged WHERE octet_length(content) > 0
),
cnt AS (SELECT path, b, count(*) AS c FROM tok GROUP BY 1, 2),
m AS (SELECT path, map(list(b), list(c)) AS counts, sum(c) AS total FROM cnt GROUP BY path)
SELECT t.item_id, t.path,
       list_transform(range(256), lambda i: coalesce(m.counts[printf('%02X', i)] / m.total, 0.0)) AS probabilities
FROM tagged t LEFT JOIN m ON t.path = m.path
"""

TAG_FILE_VALIDATION = r"""
WITH d AS (SELECT DISTINCT ON (path, modification_time) path, modification_time, length, content FROM tag_files),
l AS (
  SELECT *, CASE WHEN a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS lines
  FROM (
    SELECT *, string_split(replace(replace(replace(regexp_replace(hex(content), '(..)', '\1 ', 'g'),
                           '0D 0A ', '|'), '0A ', '|'), '0D ', '|'), '|') AS a
    FROM d
  )
),
c AS (
  SELECT path, modification_time AT TIME ZONE 'UTC' AS modification_time, len(lines)::INTEGER AS n_lines,
         NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^tags[0-9]+\.txt$') AS bad_name,
         length = 0 AS empty,
         try(decode(content)) IS NULL AS bad_utf8,
         substr(hex(content), 1, 6) = 'EFBBBF' AS has_bom,
         list_contains(lines, '') AS blank_line,
         len(list_distinct(lines)) < len(lines) AS repeated_tag,
         coalesce(list_bool_or(list_transform(lines, lambda x: length(replace(x, ' ', '')) > 510)), false) AS long_tag
  FROM l
)
SELECT *, NOT (bad_name OR empty OR bad_utf8 OR has_bom OR blank_line OR repeated_tag OR long_tag) AS ok FROM c
"""

TOP_K_PREDICTIONS = "WITH" + TOP5_CTE + r"""
SELECT item_id, list(struct_pack(category_id := category_id, score := score) ORDER BY rank) AS top FROM top5 GROUP BY item_id
"""

_CATEGORY_LISTS = EVERYTHING + r"""
, c2t AS (
  SELECT category_id, count(*) AS n_pairs,
         list(struct_pack(tag_id := tag_id, score := score) ORDER BY tag_id, score) AS pairs
  FROM pairs WHERE score > 0.5 GROUP BY category_id HAVING count(*) > 1
),
t2c AS (
  SELECT tag_id, count(*) AS n_pairs,
         list(struct_pack(category_id := category_id, score := score) ORDER BY category_id, score) AS pairs
  FROM pairs WHERE score > 0.2 GROUP BY tag_id HAVING count(*) > 1
)
"""

CATEGORY_TAGS = _CATEGORY_LISTS + "SELECT category_id, n_pairs, pairs FROM c2t"

TAG_CATEGORIES = _CATEGORY_LISTS + "SELECT tag_id, n_pairs, pairs FROM t2c"

TAG_CATEGORY_ASSOCIATIONS = _CATEGORY_LISTS + "SELECT category_id, pairs FROM c2t"

TAG_CATEGORY_LISTS_JOB = _CATEGORY_LISTS + "SELECT tag_id, pairs FROM t2c"

_SCORED_TOP = _ALL + r"""
, st AS (
  SELECT s.item_id, any_value(s.tag_ids) AS tag_ids,
         list(struct_pack(category_id := t.category_id, score := t.score) ORDER BY t.rank) AS top,
         list(coalesce(cn.name, '') ORDER BY t.rank) AS top_names
  FROM scored s JOIN top5 t ON s.item_id = t.item_id LEFT JOIN (""" + CLASS_NAMES + r""") cn ON t.category_id = cn.category_id
  GROUP BY s.item_id
)
"""

PHOTO_SCORING_JOB = _SCORED_TOP + "SELECT item_id, tag_ids, top, top_names FROM st"

STREAMING_PHOTO_SCORING = _SCORED_TOP + "SELECT item_id, tag_ids, top FROM st"

CATEGORY_VECTORS = _ALL + r"""
SELECT category_id, count(*) AS n,
       list(struct_pack(item_id := item_id, indices := indices, "values" := list_transform(indices, lambda x: score))
            ORDER BY item_id) AS vectors
FROM obs GROUP BY category_id
"""

CATEGORY_TAG_PAIRS_LONG = EVERYTHING + r"""
SELECT category_id, tag_id, score, item_id, tag_pos FROM pairs
WHERE score > 0.5 AND category_id IN (SELECT category_id FROM pairs WHERE score > 0.5 GROUP BY 1 HAVING count(*) > 1)
"""

TAG_CATEGORY_PAIRS_LONG = EVERYTHING + r"""
SELECT tag_id, category_id, score, item_id, tag_pos FROM pairs
WHERE score > 0.2 AND tag_id IN (SELECT tag_id FROM pairs WHERE score > 0.2 GROUP BY 1 HAVING count(*) > 1)
"""
