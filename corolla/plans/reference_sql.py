"""Reference SQL (DuckDB dialect) that states what the jobs return, for testing them.

Each constant is a complete query over the input tables registered as views
under their own names.  Nearest neighbours are found by brute force here:
every pair is compared, which is only sensible on small test tables, and is
exactly what makes it a good check of the partitioned search.
"""

# Valid labelled rows of a specimen table: one per id, four finite measurements, exact label.
_VALID = """
{name} AS (
  SELECT s.specimen_id, c.class_index AS label, s.site,
         s.sepal_length AS x1, s.sepal_width AS x2, s.petal_length AS x3, s.petal_width AS x4
  FROM (SELECT DISTINCT ON (specimen_id) * FROM {table} ORDER BY specimen_id) s
  JOIN species_classes c ON s.species = c.label
  WHERE isfinite(s.sepal_length) AND isfinite(s.sepal_width)
    AND isfinite(s.petal_length) AND isfinite(s.petal_width)
)"""

TRAIN = _VALID.format(name="train", table="specimens")
TEST = _VALID.format(name="test", table="holdout_specimens")

_SQ = "((q.x1 - t.x1) ^ 2 + (q.x2 - t.x2) ^ 2 + (q.x3 - t.x3) ^ 2 + (q.x4 - t.x4) ^ 2)"

# Nearest training row of every test row: rounded squared distance, then lowest id.
_NEAREST = f"""
nearest AS (
  SELECT q.specimen_id AS query_id, t.specimen_id AS train_id, t.label AS predicted,
         sqrt({_SQ}) AS distance
  FROM test q, train t
  QUALIFY row_number() OVER (PARTITION BY q.specimen_id ORDER BY round({_SQ}, 9), t.specimen_id) = 1
)"""

_PREDICTED = f"""WITH {TRAIN}, {TEST}, {_NEAREST},
scored AS (
  SELECT q.specimen_id, q.site, q.label, n.predicted, n.predicted = q.label AS correct
  FROM test q JOIN nearest n ON n.query_id = q.specimen_id
)"""


def _pct(hits: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN ((20000 * ({hits})::BIGINT + ({n})::BIGINT) // (2 * ({n})::BIGINT)) / 100.0 END"


LABELLED_ROWS_SQL = f"""WITH {TRAIN}
SELECT specimen_id, [x1, x2, x3, x4] AS features, label FROM train"""

SPECIMEN_CHECK_SQL = """
SELECT specimen_id, reason IS NULL AS valid, reason FROM (
  SELECT s.specimen_id,
    CASE WHEN s.sepal_length IS NULL OR s.sepal_width IS NULL OR s.petal_length IS NULL OR s.petal_width IS NULL
           THEN 'null_measurement'
         WHEN NOT (isfinite(s.sepal_length) AND isfinite(s.sepal_width) AND isfinite(s.petal_length)
                   AND isfinite(s.petal_width)) THEN 'nonfinite_measurement'
         WHEN s.species IS NULL THEN 'null_species'
         WHEN c.class_index IS NULL THEN 'unknown_species'
    END AS reason
  FROM (SELECT DISTINCT ON (specimen_id) * FROM specimens ORDER BY specimen_id) s
  LEFT JOIN species_classes c ON s.species = c.label
)"""

FEATURE_VECTOR_SQL = """
SELECT specimen_id, [sepal_length, sepal_width, petal_length, petal_width] AS features, species FROM specimens"""

LABEL_ENCODING_SQL = """
SELECT s.specimen_id, s.species, c.class_index AS label
FROM (SELECT DISTINCT ON (specimen_id) specimen_id, species FROM specimens ORDER BY specimen_id) s
LEFT JOIN species_classes c ON s.species = c.label"""

LABEL_DECODING_SQL = """
SELECT s.specimen_id, c.class_index AS label, c.display_name
FROM (SELECT DISTINCT ON (specimen_id) specimen_id, species FROM holdout_specimens ORDER BY specimen_id) s
JOIN species_classes c ON s.species = c.label"""

CLASS_COUNT_SQL = f"""WITH {TRAIN},
counts AS (SELECT c.class_index, c.display_name, count(t.specimen_id) AS n
           FROM species_classes c LEFT JOIN train t ON t.label = c.class_index
           GROUP BY c.class_index, c.display_name)
SELECT class_index, display_name, n, {_pct("n", "(SELECT sum(n) FROM counts)")} AS share FROM counts"""

FEATURE_SUMMARY_SQL = f"""WITH {TRAIN},
long AS (
  SELECT label, 'sepal_length' AS feature, x1 AS v FROM train UNION ALL
  SELECT label, 'sepal_width', x2 FROM train UNION ALL
  SELECT label, 'petal_length', x3 FROM train UNION ALL
  SELECT label, 'petal_width', x4 FROM train
)
SELECT feature, count(*) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS stddev,
       CASE WHEN count(*) >= 2 AND var_samp(v) > 0 AND var_samp(label::DOUBLE) > 0
            THEN corr(v, label::DOUBLE) END AS class_corr
FROM long GROUP BY feature"""

FEATURE_CLASS_STATS_SQL = f"""WITH {TRAIN},
long AS (
  SELECT label, 'sepal_length' AS feature, x1 AS v FROM train UNION ALL
  SELECT label, 'sepal_width', x2 FROM train UNION ALL
  SELECT label, 'petal_length', x3 FROM train UNION ALL
  SELECT label, 'petal_width', x4 FROM train
)
SELECT label AS class_index, feature, count(*) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS stddev
FROM long GROUP BY label, feature"""

DUPLICATE_ID_SQL = """
SELECT specimen_id, count(*)::INTEGER AS n_rows,
       count(DISTINCT (sepal_length, sepal_width, petal_length, petal_width, species, site, measured_at)) = 1
       AND count(DISTINCT (sepal_length IS NULL, sepal_width IS NULL, petal_length IS NULL, petal_width IS NULL,
                           species IS NULL, site IS NULL, measured_at IS NULL)) = 1 AS identical
FROM specimens GROUP BY specimen_id HAVING count(*) >= 2"""

CONFLICTING_VECTOR_SQL = f"""WITH {TRAIN}
SELECT [x1, x2, x3, x4] AS features, count(*) AS n_specimens, list_sort(list(DISTINCT label)) AS labels,
       min(specimen_id) AS min_specimen_id
FROM train GROUP BY x1, x2, x3, x4 HAVING count(DISTINCT label) >= 2"""

HOLDOUT_LEAKAGE_SQL = f"""WITH {TRAIN}, {TEST}
SELECT q.specimen_id, sum(CASE WHEN t.label = q.label THEN 1 ELSE 0 END)::BIGINT AS n_same_label,
       sum(CASE WHEN t.label <> q.label THEN 1 ELSE 0 END)::BIGINT AS n_other_label
FROM test q JOIN train t ON q.x1 = t.x1 AND q.x2 = t.x2 AND q.x3 = t.x3 AND q.x4 = t.x4
GROUP BY q.specimen_id"""

NEAREST_TRAINING_ROW_SQL = f"""WITH {TRAIN}, {TEST}, {_NEAREST}
SELECT query_id, 1 AS rank, train_id, distance FROM nearest"""

NEIGHBOUR_SHARE_SQL = f"""WITH {TRAIN}, {TEST}, {_NEAREST}
SELECT n.query_id, c.class_index, CASE WHEN c.class_index = n.predicted THEN 1.0 ELSE 0.0 END AS probability
FROM nearest n, species_classes c"""

NEIGHBOUR_PREDICTION_SQL = f"""{_PREDICTED}
SELECT s.specimen_id, s.predicted, c.display_name AS predicted_name, s.label, s.correct
FROM scored s JOIN species_classes c ON c.class_index = s.predicted"""

NEIGHBOUR_PERCENT_SQL = f"""WITH {TRAIN}, {TEST}, {_NEAREST}
SELECT n.query_id AS specimen_id, c.display_name AS name,
       CASE WHEN c.class_index = n.predicted THEN 100.0 ELSE 0.0 END AS value
FROM nearest n, species_classes c"""

HOLDOUT_ACCURACY_SQL = f"""{_PREDICTED},
rejected AS (
  SELECT count(DISTINCT h.specimen_id) AS n FROM holdout_specimens h
  WHERE h.specimen_id NOT IN (SELECT specimen_id FROM test)
)
SELECT count(*) AS n_test, count(*) FILTER (WHERE correct) AS n_correct,
       {_pct("count(*) FILTER (WHERE correct)", "count(*)")} AS accuracy, (SELECT n FROM rejected) AS n_rejected
FROM scored"""

CONFUSION_SQL = f"""{_PREDICTED}
SELECT a.class_index AS label, b.class_index AS predicted, count(s.specimen_id) AS n
FROM species_classes a CROSS JOIN species_classes b
LEFT JOIN scored s ON s.label = a.class_index AND s.predicted = b.class_index
GROUP BY a.class_index, b.class_index"""

CLASS_RECALL_SQL = f"""{_PREDICTED},
per AS (
  SELECT c.class_index, c.display_name,
         (SELECT count(*) FROM scored WHERE label = c.class_index) AS n_true,
         (SELECT count(*) FROM scored WHERE predicted = c.class_index) AS n_predicted,
         (SELECT count(*) FROM scored WHERE label = c.class_index AND correct) AS n_correct
  FROM species_classes c
)
SELECT class_index, display_name, n_true, n_predicted, n_correct,
       {_pct("n_correct", "n_true")} AS recall, {_pct("n_correct", "n_predicted")} AS precision
FROM per"""

SITE_ACCURACY_SQL = f"""{_PREDICTED}
SELECT site, count(*) AS n, count(*) FILTER (WHERE correct) AS n_correct,
       {_pct("count(*) FILTER (WHERE correct)", "count(*)")} AS accuracy
FROM scored GROUP BY site"""

K_SWEEP_SQL = f"""WITH {TRAIN}, {TEST},
ranked AS (
  SELECT q.specimen_id AS qid, q.label AS truth, t.label,
         row_number() OVER (PARTITION BY q.specimen_id ORDER BY round({_SQ}, 9), t.specimen_id) AS rk
  FROM test q, train t
  QUALIFY rk <= 15
),
ks AS (SELECT unnest([1, 3, 5, 7, 9, 15]) AS k),
votes AS (
  SELECT k.k, r.qid, r.truth, r.label, count(*) AS v
  FROM ks k JOIN ranked r ON r.rk <= k.k GROUP BY k.k, r.qid, r.truth, r.label
),
pred AS (
  SELECT k, qid, truth, label AS predicted FROM votes
  QUALIFY row_number() OVER (PARTITION BY k, qid ORDER BY v DESC, label) = 1
)
SELECT k::INTEGER AS k, count(*) AS n, count(*) FILTER (WHERE predicted = truth) AS n_correct,
       {_pct("count(*) FILTER (WHERE predicted = truth)", "count(*)")} AS accuracy
FROM pred GROUP BY k"""

CROSS_VALIDATION_SQL = f"""WITH {TRAIN},
folded AS (SELECT *, (specimen_id % 5)::INTEGER AS fold FROM train),
nearest AS (
  SELECT q.specimen_id, q.fold, q.label, t.label AS predicted
  FROM folded q JOIN folded t ON t.fold <> q.fold
  QUALIFY row_number() OVER (PARTITION BY q.specimen_id ORDER BY round({_SQ}, 9), t.specimen_id) = 1
)
SELECT fold, count(*) AS n, count(*) FILTER (WHERE predicted = label) AS n_correct,
       {_pct("count(*) FILTER (WHERE predicted = label)", "count(*)")} AS accuracy
FROM nearest GROUP BY fold"""

SITE_MODEL_SQL = f"""WITH {TRAIN},
nearest AS (
  SELECT q.specimen_id, q.site, q.label, t.label AS predicted
  FROM train q JOIN train t ON t.site IS NOT DISTINCT FROM q.site
  QUALIFY row_number() OVER (PARTITION BY q.specimen_id ORDER BY round({_SQ}, 9), t.specimen_id) = 1
)
SELECT site, count(*) AS n, count(*) FILTER (WHERE predicted = label) AS n_correct,
       {_pct("count(*) FILTER (WHERE predicted = label)", "count(*)")} AS accuracy
FROM nearest GROUP BY site"""

TRAINING_ACCURACY_SQL = f"""WITH {TRAIN},
nearest AS (
  SELECT q.specimen_id, q.label, t.label AS predicted
  FROM train q, train t
  QUALIFY row_number() OVER (PARTITION BY q.specimen_id ORDER BY round({_SQ}, 9), t.specimen_id) = 1
),
rejected AS (
  SELECT count(DISTINCT s.specimen_id) AS n FROM specimens s
  WHERE s.specimen_id NOT IN (SELECT specimen_id FROM train)
)
SELECT {_pct("count(*) FILTER (WHERE predicted = label)", "count(*)")} AS accuracy, count(*) AS n_train,
       (SELECT n FROM rejected) AS n_rejected
FROM nearest"""

MODEL_METADATA_SQL = f"""WITH {TRAIN}
SELECT 'knn' AS kind, 1 AS k, ['sepal_length', 'sepal_width', 'petal_length', 'petal_width'] AS features,
       (SELECT list(label ORDER BY class_index) FROM species_classes) AS labels,
       (SELECT list(display_name ORDER BY class_index) FROM species_classes) AS display_names,
       (SELECT count(*) FROM train) AS n_rows"""

# ---- scoring requests -------------------------------------------------------------------------

_NUM = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _field(key: str, alias: str) -> str:
    path = f"'$.{key}'"
    return f"""
    CASE WHEN is_obj THEN json_type(body, {path}) END AS t_{alias},
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(body, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           THEN TRY_CAST(json_extract(body, {path}) AS DOUBLE)
         WHEN json_type(body, {path}) = 'VARCHAR' AND regexp_matches(json_extract_string(body, {path}), '{_NUM}')
           THEN TRY_CAST(trim(json_extract_string(body, {path}), E' \\t\\n\\r\\f\\v') AS DOUBLE)
    END AS {alias}"""


_REQUESTS = f"""
first AS (
  SELECT DISTINCT ON (request_id) request_id, client_id, sent_at, received_at, body
  FROM predict_requests ORDER BY request_id, received_at
),
objects AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM first
),
fields AS (
  SELECT request_id, client_id, received_at, body, is_obj,
    {_field("sepalLength", "x1")}, {_field("sepalWidth", "x2")},
    {_field("petalLength", "x3")}, {_field("petalWidth", "x4")}
  FROM objects
),
checked AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'bad_json'
         WHEN coalesce(t_x1, 'NULL') = 'NULL' OR coalesce(t_x2, 'NULL') = 'NULL'
           OR coalesce(t_x3, 'NULL') = 'NULL' OR coalesce(t_x4, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN NOT coalesce(isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4), false) THEN 'bad_value'
    END AS reason
  FROM fields
)"""

_REQUEST_NEAREST = f"""
scored AS (
  SELECT c.*, n.predicted FROM checked c LEFT JOIN (
    SELECT q.request_id, t.label AS predicted
    FROM checked q, train t
    WHERE q.reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY round({_SQ}, 9), t.specimen_id) = 1
  ) n ON n.request_id = c.request_id
)"""

REQUEST_VECTOR_SQL = f"""WITH {_REQUESTS}
SELECT request_id, CASE WHEN reason IS NULL THEN [x1, x2, x3, x4] END AS features, reason FROM checked"""

REQUEST_FIRST_ARRIVAL_SQL = """
WITH first AS (
  SELECT DISTINCT ON (request_id) request_id, client_id, sent_at, body, received_at
  FROM predict_requests ORDER BY request_id, received_at
),
spans AS (
  SELECT request_id, max(received_at) AS last_received_at, count(*)::INTEGER AS deliveries
  FROM predict_requests GROUP BY request_id
)
SELECT f.request_id, f.client_id, f.sent_at, f.body, f.received_at AS first_received_at,
       s.last_received_at, s.deliveries
FROM first f JOIN spans s USING (request_id)"""

TAGGED_REQUEST_SQL = """
SELECT request_id, client_id, sent_at, received_at, body, 'test' AS tag FROM predict_requests"""

_RESULT = """
CASE WHEN reason IS NULL THEN (
  SELECT list({'name': c.display_name, 'value': CASE WHEN c.class_index = predicted THEN 100.0 ELSE 0.0 END}
              ORDER BY c.class_index)
  FROM species_classes c) END"""

PREDICT_RESULT_SQL = f"""WITH {TRAIN}, {_REQUESTS}, {_REQUEST_NEAREST}
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, {_RESULT} AS result
FROM scored"""

PREDICT_JSON_SQL = f"""WITH {TRAIN}, {_REQUESTS}, {_REQUEST_NEAREST}
SELECT request_id, (
  SELECT '[' || string_agg('{{"name":"' || c.display_name || '","value":'
                           || CASE WHEN c.class_index = predicted THEN '100.0' ELSE '0.0' END || '}}',
                           ',' ORDER BY c.class_index) || ']'
  FROM species_classes c) AS json
FROM scored WHERE reason IS NULL"""

DAILY_EXPORT_SQL = f"""WITH {TRAIN},
first AS (
  SELECT DISTINCT ON (request_id, CAST(received_at AS DATE)) request_id, CAST(received_at AS DATE) AS run_date,
         client_id, sent_at, received_at, body
  FROM predict_requests ORDER BY request_id, CAST(received_at AS DATE), received_at
),
objects AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM first),
fields AS (
  SELECT request_id, run_date, body, is_obj,
    {_field("sepalLength", "x1")}, {_field("sepalWidth", "x2")},
    {_field("petalLength", "x3")}, {_field("petalWidth", "x4")}
  FROM objects
),
checked AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'bad_json'
         WHEN coalesce(t_x1, 'NULL') = 'NULL' OR coalesce(t_x2, 'NULL') = 'NULL'
           OR coalesce(t_x3, 'NULL') = 'NULL' OR coalesce(t_x4, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN NOT coalesce(isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4), false) THEN 'bad_value'
    END AS reason
  FROM fields
),
nearest AS (
  SELECT q.request_id, q.run_date, t.label AS predicted
  FROM checked q, train t WHERE q.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY q.request_id, q.run_date ORDER BY round({_SQ}, 9), t.specimen_id) = 1
)
SELECT c.request_id, c.run_date, CASE WHEN c.reason IS NULL THEN 'ok' ELSE 'rejected' END AS status,
       sc.display_name AS predicted, 'test' AS tag
FROM checked c LEFT JOIN nearest n ON n.request_id = c.request_id AND n.run_date = c.run_date
LEFT JOIN species_classes sc ON sc.class_index = n.predicted"""

REJECT_SUMMARY_SQL = f"""WITH {_REQUESTS}
SELECT client_id, reason, count(*) AS n FROM checked WHERE reason IS NOT NULL GROUP BY client_id, reason"""

CLIENT_COUNT_SQL = f"""WITH {_REQUESTS},
rows_per AS (SELECT request_id, count(*) AS n FROM predict_requests GROUP BY request_id),
per AS (
  SELECT c.client_id, sum(r.n)::BIGINT AS n_rows, count(*) AS n_requests,
         count(*) FILTER (WHERE c.reason IS NOT NULL) AS n_rejected
  FROM checked c JOIN rows_per r USING (request_id) GROUP BY c.client_id
)
SELECT client_id, n_rows, n_requests, n_rejected,
       {_pct("n_requests", "(SELECT count(*) FROM checked)")} AS share
FROM per"""

DAILY_MIX_SQL = f"""WITH {TRAIN}, {_REQUESTS}, {_REQUEST_NEAREST}
SELECT CAST(s.received_at AS DATE) AS day, c.display_name AS predicted, count(*) AS n
FROM scored s LEFT JOIN species_classes c ON c.class_index = s.predicted
GROUP BY CAST(s.received_at AS DATE), c.display_name"""

STREAM_REJECT_SQL = f"""WITH {_REQUESTS}
SELECT request_id, client_id, reason, body FROM checked WHERE reason IS NOT NULL"""

STREAM_DISTINCT_SQL = """
SELECT DISTINCT ON (request_id) request_id, client_id, sent_at, body
FROM predict_requests ORDER BY request_id, received_at"""

_TRAIN_REQUESTS = f"""
first AS (
  SELECT DISTINCT ON (request_id) request_id, body FROM train_requests ORDER BY request_id, received_at
),
objects AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM first),
typed AS (
  SELECT request_id, is_obj,
    CASE WHEN is_obj THEN list_contains(json_keys(body), 'C') ELSE false END AS present,
    CASE WHEN is_obj THEN json_type(body, '$.C') END AS t,
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(body, '$.C') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           THEN TRY_CAST(json_extract(body, '$.C') AS DOUBLE)
         WHEN json_type(body, '$.C') = 'VARCHAR' AND regexp_matches(json_extract_string(body, '$.C'), '{_NUM}')
           THEN TRY_CAST(trim(json_extract_string(body, '$.C'), E' \\t\\n\\r\\f\\v') AS DOUBLE)
    END AS v
  FROM objects
),
parsed AS (
  SELECT request_id,
    CASE WHEN NOT is_obj THEN 'bad_json'
         WHEN present AND NOT coalesce(isfinite(v), false) THEN 'bad_value'
         WHEN (CASE WHEN present THEN v ELSE 1.0 END) <= 0 THEN 'not_positive'
    END AS reason,
    CASE WHEN present THEN v ELSE 1.0 END AS value
  FROM typed
)"""

TRAIN_REQUEST_SQL = f"""WITH {_TRAIN_REQUESTS}
SELECT request_id, CASE WHEN reason IS NULL THEN value END AS c, reason FROM parsed"""

TRAIN_REPLY_SQL = f"""WITH {TRAIN}, {_TRAIN_REQUESTS},
nearest AS (
  SELECT q.specimen_id, q.label, t.label AS predicted
  FROM train q, train t
  QUALIFY row_number() OVER (PARTITION BY q.specimen_id ORDER BY round({_SQ}, 9), t.specimen_id) = 1
),
acc AS (SELECT {_pct("count(*) FILTER (WHERE predicted = label)", "count(*)")} AS accuracy FROM nearest)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN reason IS NULL THEN value END AS c,
       CASE WHEN reason IS NULL THEN (SELECT accuracy FROM acc) END AS accuracy
FROM parsed"""

# ---- uploaded CSV files -----------------------------------------------------------------------

_LINES = """
split AS (SELECT file_id, uploaded_at, content, string_split(replace(content, E'\\r\\n', E'\\n'), E'\\n') AS lines
          FROM upload_files),
headed AS (
  SELECT file_id, uploaded_at, content, lines, string_split(lines[1], ',') AS header FROM split
),
usable AS (
  SELECT *, len(header) AS n_header,
    len(list_filter(header, lambda x: x = 'sepal_length')) = 1 AND len(list_filter(header, lambda x: x = 'sepal_width')) = 1
    AND len(list_filter(header, lambda x: x = 'petal_length')) = 1 AND len(list_filter(header, lambda x: x = 'petal_width')) = 1
    AND len(list_filter(header, lambda x: x = 'species')) = 1 AS ok
  FROM headed
),
lines AS (
  SELECT u.file_id, u.uploaded_at, u.content, u.header, u.n_header, u.ok,
         g.i::INTEGER AS line_no, u.lines[g.i] AS line
  FROM usable u, LATERAL (SELECT unnest(range(1, len(u.lines) + 1)) AS i) g
),
data AS (
  SELECT *, string_split(line, ',') AS cells, len(string_split(line, ','))::INTEGER AS n_cells
  FROM lines WHERE ok AND line_no > 1 AND line <> ''
),
bound AS (
  SELECT file_id, uploaded_at, content, line_no, n_cells, n_header,
    cells[list_position(header, 'sepal_length')] AS sepal_length,
    cells[list_position(header, 'sepal_width')] AS sepal_width,
    cells[list_position(header, 'petal_length')] AS petal_length,
    cells[list_position(header, 'petal_width')] AS petal_width,
    cells[list_position(header, 'species')] AS species
  FROM data
)"""

_NUMBER_CELL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _cell(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_NUMBER_CELL}') THEN TRY_CAST({c} AS DOUBLE) END"


_VALID_LINES = f"""
checked AS (
  SELECT b.file_id, b.uploaded_at, b.content, b.line_no,
    {_cell("b.sepal_length")} AS x1, {_cell("b.sepal_width")} AS x2,
    {_cell("b.petal_length")} AS x3, {_cell("b.petal_width")} AS x4,
    c.class_index AS label, b.n_cells = b.n_header AS count_ok
  FROM bound b LEFT JOIN species_classes c ON c.label = b.species
),
valid AS (
  SELECT * FROM checked
  WHERE count_ok AND label IS NOT NULL
    AND coalesce(isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4), false)
)"""

CSV_RECORD_SQL = f"""WITH {_LINES}
SELECT file_id, line_no, sepal_length, sepal_width, petal_length, petal_width, species
FROM bound WHERE n_cells = n_header"""

CSV_REJECT_SQL = f"""WITH {_LINES}
SELECT file_id, 1 AS line_no, 'bad_header' AS reason, n_header::INTEGER AS n_cells FROM usable WHERE NOT ok
UNION ALL
SELECT file_id, line_no, 'cell_count' AS reason, n_cells FROM bound WHERE n_cells <> n_header"""

FILE_MODEL_SQL = f"""WITH {_LINES}, {_VALID_LINES},
nearest AS (
  SELECT q.file_id, q.line_no, q.label, t.label AS predicted
  FROM valid q JOIN valid t ON t.file_id = q.file_id
  QUALIFY row_number() OVER (PARTITION BY q.file_id, q.line_no ORDER BY round({_SQ}, 9), t.line_no) = 1
),
per AS (SELECT file_id, count(*)::INTEGER AS n_valid, count(*) FILTER (WHERE predicted = label) AS n_correct
        FROM nearest GROUP BY file_id),
lines_per AS (SELECT file_id, count(*) FILTER (WHERE line_no > 1 AND line <> '')::INTEGER AS n_lines,
                     bool_and(ok) AS ok FROM lines GROUP BY file_id)
SELECT l.file_id, CASE WHEN l.ok THEN 'ok' ELSE 'bad_header' END AS status, l.n_lines,
       coalesce(p.n_valid, 0)::INTEGER AS n_valid, {_pct("p.n_correct", "coalesce(p.n_valid, 0)")} AS accuracy
FROM lines_per l LEFT JOIN per p USING (file_id)"""

_FIRST_UPLOADS = """
firsts AS (
  SELECT file_id FROM upload_files
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY uploaded_at, file_id) = 1
)"""

CLEAN_UPLOAD_SQL = f"""WITH {_LINES}, {_VALID_LINES}, {_FIRST_UPLOADS}
SELECT file_id, line_no, [x1, x2, x3, x4] AS features, label FROM valid
WHERE file_id IN (SELECT file_id FROM firsts)"""

UPLOAD_MODEL_ACCURACY_SQL = f"""WITH {_LINES}, {_VALID_LINES}, {_FIRST_UPLOADS}, {TEST},
train AS (SELECT * FROM valid WHERE file_id IN (SELECT file_id FROM firsts)),
nearest AS (
  SELECT q.specimen_id, q.label, t.label AS predicted
  FROM test q, train t
  QUALIFY row_number() OVER (PARTITION BY q.specimen_id ORDER BY round({_SQ}, 9), t.file_id, t.line_no) = 1
)
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE predicted = label) AS n_correct,
       {_pct("count(*) FILTER (WHERE predicted = label)", "count(*)")} AS accuracy
FROM nearest"""

# ---- kernel mean difference model ------------------------------------------------------------

KERNEL_VOTE_SQL = f"""WITH {TRAIN}, {TEST},
sizes AS (SELECT label, count(*)::DOUBLE AS n FROM train GROUP BY label),
means AS (
  SELECT q.specimen_id, t.label, sum(exp(-0.25 * {_SQ})) / any_value(s.n) AS m
  FROM test q, train t JOIN sizes s ON s.label = t.label
  GROUP BY q.specimen_id, t.label
),
wide AS (
  SELECT q.specimen_id,
    coalesce(max(m) FILTER (WHERE means.label = 0), 0) AS m0,
    coalesce(max(m) FILTER (WHERE means.label = 1), 0) AS m1,
    coalesce(max(m) FILTER (WHERE means.label = 2), 0) AS m2
  FROM test q LEFT JOIN means USING (specimen_id) GROUP BY q.specimen_id
),
dec AS (SELECT specimen_id, [m0 - m1, m0 - m2, m1 - m2] AS decisions FROM wide),
votes AS (
  SELECT specimen_id, decisions,
    (decisions[1] > 0)::INTEGER + (decisions[2] > 0)::INTEGER AS w0,
    (decisions[1] <= 0)::INTEGER + (decisions[3] > 0)::INTEGER AS w1,
    (decisions[2] <= 0)::INTEGER + (decisions[3] <= 0)::INTEGER AS w2
  FROM dec
)
SELECT specimen_id, decisions,
  (CASE WHEN w0 >= w1 AND w0 >= w2 THEN 0 WHEN w1 >= w2 THEN 1 ELSE 2 END)::INTEGER AS predicted
FROM votes"""

REPLAYED_ANSWER_SQL = f"""WITH {_LINES}, {_VALID_LINES.replace("checked", "cells_read")}, {_REQUESTS},
live AS (
  SELECT c.*, m.file_id
  FROM checked c LEFT JOIN (SELECT DISTINCT file_id, uploaded_at FROM valid) m
    ON c.reason IS NULL AND m.uploaded_at <= c.received_at
  QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY m.uploaded_at DESC NULLS LAST, m.file_id DESC) = 1
),
nearest AS (
  SELECT q.request_id, t.label FROM live q JOIN valid t ON t.file_id = q.file_id
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY round({_SQ}, 9), t.line_no) = 1
)
SELECT l.request_id, CASE WHEN l.reason IS NOT NULL THEN 'rejected' WHEN l.file_id IS NULL THEN 'no_model' ELSE 'ok' END AS status,
       l.file_id, c.display_name AS predicted
FROM live l LEFT JOIN nearest n USING (request_id) LEFT JOIN species_classes c ON c.class_index = n.label"""

OUTVOTED_LABEL_SQL = f"""WITH {TRAIN},
ranked AS (
  SELECT q.specimen_id, q.label AS own, t.label, round({_SQ}, 9) AS d,
         row_number() OVER (PARTITION BY q.specimen_id ORDER BY round({_SQ}, 9)) AS place
  FROM train q JOIN train t ON t.specimen_id <> q.specimen_id
),
reach AS (SELECT *, max(d) FILTER (WHERE place = 3) OVER (PARTITION BY specimen_id) AS third FROM ranked),
votes AS (SELECT specimen_id, own, label, count(*) AS n FROM reach WHERE d <= coalesce(third, d) GROUP BY ALL),
judged AS (
  SELECT specimen_id, own AS label, first(label ORDER BY n DESC, label) AS voted, sum(n)::BIGINT AS n_neighbours,
         coalesce(max(n) FILTER (WHERE label = own), 0) AS n_agree, max(n) FILTER (WHERE label <> own) AS n_other
  FROM votes GROUP BY specimen_id, own
)
SELECT specimen_id, label, voted, n_neighbours, n_agree FROM judged WHERE n_other > n_agree"""

REQUEST_NOVELTY_SQL = f"""WITH {TRAIN}, {TEST}, {_REQUESTS},
known AS (SELECT q.specimen_id, min(round({_SQ}, 9)) AS d FROM test q, train t GROUP BY q.specimen_id),
asked AS (SELECT q.request_id, min(round({_SQ}, 9)) AS d FROM checked q, train t WHERE q.reason IS NULL GROUP BY q.request_id)
SELECT request_id, sqrt(d) AS distance,
       (1 + (SELECT count(*) FROM known k WHERE k.d >= a.d)) / (1.0 + (SELECT count(*) FROM known)) AS p_value
FROM asked a"""


def _measurements(rows: str, *keys: str) -> str:
    names = ("sepal_length", "sepal_width", "petal_length", "petal_width")
    return " UNION ALL ".join(f"SELECT {''.join(k + ', ' for k in keys)}'{n}' AS feature, x{i} AS v FROM {rows}"
                              for i, n in enumerate(names, 1))


FEATURE_DRIFT_SQL = f"""WITH {TRAIN}, {_REQUESTS},
trained AS ({_measurements("train")}),
asked AS ({_measurements("(SELECT * FROM checked WHERE reason IS NULL)", "received_at::DATE AS day")}),
places AS (SELECT feature, v FROM trained UNION SELECT feature, v FROM asked),
known AS (SELECT p.feature, p.v, count(*) FILTER (WHERE t.v <= p.v) / count(*) AS share
          FROM places p JOIN trained t USING (feature) GROUP BY p.feature, p.v),
daily AS (SELECT a.day, p.feature, p.v, count(*) AS n, count(*) FILTER (WHERE a.v <= p.v) / count(*) AS share
          FROM places p JOIN asked a USING (feature) GROUP BY a.day, p.feature, p.v)
SELECT d.day, d.feature, any_value(d.n) AS n, max(abs(d.share - k.share)) AS drift
FROM daily d JOIN known k USING (feature, v) GROUP BY d.day, d.feature"""

PLAUSIBLE_CLASS_SQL = f"""WITH {TRAIN}, {TEST}, {_REQUESTS},
known AS (SELECT q.specimen_id, q.label, min(round({_SQ}, 9)) AS d FROM test q JOIN train t USING (label) GROUP BY ALL),
asked AS (SELECT q.request_id, t.label, min(round({_SQ}, 9)) AS d
          FROM checked q, train t WHERE q.reason IS NULL GROUP BY ALL),
judged AS (SELECT a.request_id, a.label,
                  20 * (1 + count(k.d) FILTER (WHERE k.d >= a.d)) > 1 + count(k.d) AS plausible
           FROM asked a LEFT JOIN known k USING (label) GROUP BY ALL)
SELECT request_id, coalesce(list(display_name ORDER BY class_index) FILTER (WHERE plausible), []) AS classes
FROM judged JOIN species_classes c ON c.class_index = judged.label GROUP BY request_id"""

LATE_REQUEST_SQL = f"""WITH {_REQUESTS}
SELECT first.received_at::DATE AS run_date, sent_at::DATE AS sent_date, count(*) AS n_new,
       (sum(count(*)) OVER (PARTITION BY sent_at::DATE ORDER BY first.received_at::DATE))::BIGINT AS n_total
FROM first JOIN checked USING (request_id) WHERE reason IS NULL AND sent_at IS NOT NULL GROUP BY 1, 2"""

MODEL_AGEING_SQL = f"""WITH {TRAIN},
dated AS (SELECT DISTINCT t.*, date_trunc('month', s.measured_at)::DATE AS month
          FROM train t JOIN specimens s USING (specimen_id) WHERE s.measured_at IS NOT NULL),
months AS (SELECT month, (SELECT count(*) FROM dated d WHERE d.month < m.month) AS n_train
           FROM (SELECT DISTINCT month FROM dated) m),
answered AS (
  SELECT m.month AS trained_before, q.month AS tested_month, m.n_train, q.specimen_id, q.label,
         min({{'d': round({_SQ}, 9), 'id': t.specimen_id, 'label': t.label}}).label AS predicted
  FROM months m JOIN dated q ON q.month >= m.month JOIN dated t ON t.month < m.month GROUP BY ALL)
SELECT trained_before, tested_month, n_train, count(*) AS n, count(*) FILTER (WHERE predicted = label) AS n_correct,
       {_pct("count(*) FILTER (WHERE predicted = label)", "count(*)")} AS accuracy
FROM answered GROUP BY ALL"""
