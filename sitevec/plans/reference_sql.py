"""Reference SQL (DuckDB dialect) stating what many queries return, used to test them.

Each statement reads the stored tables registered as views under their own
names and returns the columns of the query of the same name.  The statements
are written independently of the Spark jobs: CSV records are rebuilt with a
per-file running quote count and window functions instead of block scans,
JSON is checked with DuckDB's JSON functions, and top-k answers come from
plain joins.  Queries whose results need an HTML parser, a tokenizer or a
model have no statement here.
"""

from __future__ import annotations

import sys
import unicodedata


def _digit_tables() -> tuple[str, str]:
    digits = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    digits = [d for d in digits if not ("0" <= d <= "9")]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


_NON_ASCII_DIGITS, _ASCII_DIGITS = _digit_tables()

# Python's whitespace in RE2 syntax.
_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

RECORDS = f"""
lines_clean AS (
    SELECT file_id, line_no,
           CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS text
    FROM csv_lines
),
quoted AS (
    SELECT *, coalesce(sum(length(text) - length(replace(text, '"', ''))) OVER (
               PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1
               AS in_quote
    FROM lines_clean
),
assigned AS (
    SELECT *, max(CASE WHEN NOT in_quote AND text <> '' THEN line_no END) OVER (
               PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec
    FROM quoted
),
rec_text AS (
    SELECT file_id, rec AS line_no, string_agg(text, '' ORDER BY line_no) AS record, count(*) AS n_lines
    FROM assigned WHERE rec IS NOT NULL AND (in_quote OR text <> '')
    GROUP BY file_id, rec
),
rec_fields AS (
    SELECT file_id, line_no, n_lines,
           list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
               lambda x: CASE WHEN starts_with(x, '"')
                         THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                              || regexp_extract(x, '^"((?:[^"]|"")*)"?(.*)$', 2)
                         ELSE x END) AS f
    FROM rec_text
),
headers AS (
    SELECT file_id, min(line_no) AS hline, arg_min_null(f, line_no) AS header FROM rec_fields GROUP BY file_id
),
header_ok AS (
    SELECT *, list_contains(header, 'company_name') AND list_contains(header, 'company_website')
              AND list_contains(header, 'employee_size') AND list_contains(header, 'location') AS ok
    FROM headers
),
bound_all AS (
    SELECT d.file_id, d.line_no, len(d.f) AS n_fields, len(h.header) AS n_header, h.ok,
           coalesce(d.f[len(h.header) - list_position(list_reverse(h.header), 'company_name') + 1], '') AS company_name,
           coalesce(d.f[len(h.header) - list_position(list_reverse(h.header), 'company_website') + 1], '') AS company_website,
           coalesce(d.f[len(h.header) - list_position(list_reverse(h.header), 'employee_size') + 1], '') AS employee_size,
           coalesce(d.f[len(h.header) - list_position(list_reverse(h.header), 'location') + 1], '') AS location
    FROM rec_fields d JOIN header_ok h USING (file_id)
    WHERE d.line_no <> h.hline
),
raw AS (SELECT * FROM bound_all WHERE ok),
sized AS (
    SELECT *, translate(regexp_replace(employee_size, '(?:{_WS}|_)', '', 'g'), '{_NON_ASCII_DIGITS}', '{_ASCII_DIGITS}') AS compact
    FROM raw
),
cleaned AS (
    SELECT file_id, line_no, company_name,
           'https://www.' || regexp_extract(company_website, '^(?:https?://)?(?:www[.])?([^/]*)', 1) AS website,
           CASE
             WHEN employee_size IN ('1-10', '11-50', '51-200', '201-500', '500+') THEN employee_size
             WHEN NOT regexp_full_match(employee_size, '{_WS}*[+-]?\\p{{Nd}}+(?:_\\p{{Nd}}+)*{_WS}*') THEN 'NA'
             WHEN starts_with(compact, '-') THEN '1-10'
             WHEN length(ltrim(ltrim(compact, '+'), '0')) > 3 THEN '500+'
             WHEN coalesce(TRY_CAST(nullif(ltrim(ltrim(compact, '+'), '0'), '') AS INTEGER), 0) <= 10 THEN '1-10'
             WHEN TRY_CAST(ltrim(ltrim(compact, '+'), '0') AS INTEGER) <= 50 THEN '11-50'
             WHEN TRY_CAST(ltrim(ltrim(compact, '+'), '0') AS INTEGER) <= 200 THEN '51-200'
             WHEN TRY_CAST(ltrim(ltrim(compact, '+'), '0') AS INTEGER) <= 500 THEN '201-500'
             ELSE '500+' END AS size,
           CASE WHEN location = '' THEN 'NA' ELSE location END AS loc,
           company_website AS raw_website, employee_size AS raw_size, location AS raw_location
    FROM sized
)"""


def _with(body: str) -> str:
    return "WITH " + RECORDS.strip() + ",\n" + body.strip()


ARRIVALS = """
arrivals AS (
    SELECT file_id, min(event_time) AS arrived_at
    FROM (SELECT DISTINCT * FROM upload_events)
    WHERE starts_with(event_name, 'ObjectCreated') AND file_id IS NOT NULL
    GROUP BY file_id
)"""

ATTEMPTS = "attempts AS (SELECT DISTINCT attempt_id, request_id, url, attempt, started_at, elapsed_ms, http_status, error FROM page_fetches)"

MESSAGES = """
msgs AS (
    SELECT message_id, any_value(queue) AS queue, any_value(body) AS body, min(sent_at) AS sent_at,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           max(receive_count) AS deliveries, count(*) AS log_rows
    FROM queue_messages GROUP BY message_id
),
typed0 AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS vbody FROM msgs
),
typed1 AS (
    SELECT *, coalesce(json_type(vbody) = 'OBJECT', false) AS is_obj FROM typed0
),
typed AS (
    SELECT * REPLACE (CASE WHEN is_obj THEN body END AS body), body AS raw_body, is_obj FROM typed1
),
checked AS (
    SELECT *,
      CASE WHEN NOT is_obj THEN 'bad_json'
           WHEN json_extract(body, '$.company_name') IS NULL OR json_extract(body, '$.company_website') IS NULL
                OR json_extract(body, '$.employee_size') IS NULL OR json_extract(body, '$.location') IS NULL
                OR (queue = 'embed' AND json_extract(body, '$.scraped_text') IS NULL)
                OR (queue = 'index' AND json_extract(body, '$.embeddings') IS NULL)
                OR (queue = 'catalog' AND json_extract(body, '$.id') IS NULL) THEN 'missing_key'
           WHEN json_type(body, '$.company_name') <> 'VARCHAR' OR json_type(body, '$.company_website') <> 'VARCHAR'
                OR json_type(body, '$.employee_size') <> 'VARCHAR' OR json_type(body, '$.location') <> 'VARCHAR'
                OR (queue = 'embed' AND json_type(body, '$.scraped_text') <> 'VARCHAR')
                OR (queue = 'catalog' AND json_type(body, '$.id') <> 'VARCHAR')
                OR (queue = 'index' AND (json_type(body, '$.embeddings') <> 'ARRAY'
                    OR json_array_length(body, '$.embeddings') = 0
                    OR NOT list_bool_and(list_transform(json_extract(body, '$.embeddings[*]'),
                           lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))))) THEN 'bad_type'
      END AS reason
    FROM typed
),
valid AS (
    SELECT message_id, queue, sent_at,
           CASE WHEN queue = 'catalog' THEN body ->> '$.id' END AS id,
           body ->> '$.company_name' AS company_name, body ->> '$.company_website' AS company_website,
           body ->> '$.employee_size' AS employee_size, body ->> '$.location' AS location,
           CASE WHEN queue = 'embed' THEN body ->> '$.scraped_text' END AS scraped_text,
           CASE WHEN queue = 'index' THEN CAST(json_extract(body, '$.embeddings') AS DOUBLE[]) END AS embeddings
    FROM checked WHERE reason IS NULL
)"""


def _with_parts(*parts: str, body: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n" + body.strip()


STORED_FORM = """
list_slice(CAST(embedding AS DOUBLE[]), 1, 256) AS short"""

QUERIES: dict[str, str] = {
    "csv_scan": _with("SELECT file_id, line_no, company_name, company_website, employee_size, location FROM raw"),
    "clean_uploaded_files": _with(
        "SELECT file_id, line_no, company_name, website AS company_website, size AS employee_size, loc AS location FROM cleaned"
    ),
    "clean_companies": _with(
        "SELECT file_id, line_no, company_name, website AS company_website, size AS employee_size, loc AS location FROM cleaned"
    ),
    "normalize_website": _with("SELECT file_id, line_no, raw_website, website FROM cleaned"),
    "bucket_employee_size": _with("SELECT file_id, line_no, raw_size, size FROM cleaned"),
    "default_location": _with("SELECT file_id, line_no, loc AS location FROM cleaned"),
    "companies_per_website": _with(
        """SELECT website AS company_website, count(*) AS n_records, count(DISTINCT file_id) AS n_files,
                  count(DISTINCT company_name) AS n_names, count(*) / sum(count(*)) OVER () AS share
           FROM cleaned GROUP BY website"""
    ),
    "size_distribution": _with(
        "SELECT size AS employee_size, count(*) AS n_records, count(DISTINCT website) AS n_websites FROM cleaned GROUP BY size"
    ),
    "location_distribution": _with(
        "SELECT loc AS location, count(*) AS n_records, count(DISTINCT file_id) AS n_files FROM cleaned GROUP BY loc"
    ),
    "website_quirks": _with(
        f"""SELECT file_id, line_no, raw_website, website, empty_host, has_colon, has_query, has_space, has_upper
           FROM (SELECT *, substr(website, 13) AS host FROM cleaned) c,
           LATERAL (SELECT host = '' AS empty_host, contains(host, ':') AS has_colon,
                           regexp_matches(host, '[?#]') AS has_query, regexp_matches(host, '{_WS}') AS has_space,
                           regexp_matches(host, '\\p{{Lu}}') AS has_upper)
           WHERE empty_host OR has_colon OR has_query OR has_space OR has_upper"""
    ),
    "latest_company_per_website": _with_parts(
        RECORDS,
        ARRIVALS,
        body="""SELECT sha256(website) AS id, arg_max_null(company_name, (arrived_at, file_id, line_no)) AS company_name,
                       website AS company_website, arg_max_null(size, (arrived_at, file_id, line_no)) AS employee_size,
                       arg_max_null(loc, (arrived_at, file_id, line_no)) AS location, count(*) AS n_records
                FROM cleaned JOIN arrivals USING (file_id) GROUP BY website""",
    ),
    "catalog_change_preview": _with_parts(
        RECORDS,
        ARRIVALS,
        """latest AS (
            SELECT sha256(website) AS id, arg_max_null(company_name, (arrived_at, file_id, line_no)) AS company_name,
                   website AS company_website, arg_max_null(size, (arrived_at, file_id, line_no)) AS employee_size,
                   arg_max_null(loc, (arrived_at, file_id, line_no)) AS location
            FROM cleaned JOIN arrivals USING (file_id) GROUP BY website)""",
        body="""SELECT l.id,
                  CASE WHEN c.id IS NULL THEN 'insert'
                       WHEN l.company_name IS DISTINCT FROM c.company_name OR l.company_website IS DISTINCT FROM c.company_website
                         OR l.employee_size IS DISTINCT FROM c.employee_size OR l.location IS DISTINCT FROM c.location
                       THEN 'update' ELSE 'same' END AS change,
                  list_filter([CASE WHEN l.company_name IS DISTINCT FROM c.company_name THEN 'company_name' END,
                               CASE WHEN l.company_website IS DISTINCT FROM c.company_website THEN 'company_website' END,
                               CASE WHEN l.employee_size IS DISTINCT FROM c.employee_size THEN 'employee_size' END,
                               CASE WHEN l.location IS DISTINCT FROM c.location THEN 'location' END], lambda x: x IS NOT NULL)
                    AS changed_fields
                FROM latest l LEFT JOIN catalog_rows c ON c.id = l.id""",
    ),
    "csv_header_audit": _with(
        """SELECT f.file_id, f.object_key, f.has_bom, coalesce(h.header, []::VARCHAR[]) AS header,
                  list_filter(['company_name', 'company_website', 'employee_size', 'location'],
                              lambda x: NOT coalesce(list_contains(h.header, x), false)) AS missing,
                  CASE WHEN coalesce(h.ok, false) THEN 'ok' ELSE 'bad_header' END AS status
           FROM (SELECT file_id, arg_min_null(object_key, line_no) AS object_key,
                        coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom
                 FROM csv_lines GROUP BY file_id) f
           LEFT JOIN header_ok h USING (file_id)"""
    ),
    "upload_file_summary": _with(
        """SELECT f.file_id, f.object_key, f.n_lines, f.n_blank, coalesce(r.n_records, 0) AS n_records,
                  coalesce(r.n_short, 0) AS n_short, coalesce(r.n_websites, 0) AS n_websites
           FROM (SELECT file_id, arg_min_null(object_key, line_no) AS object_key, count(*) AS n_lines,
                        sum(CASE WHEN text = '' THEN 1 ELSE 0 END) AS n_blank
                 FROM lines_clean JOIN csv_lines USING (file_id, line_no) GROUP BY file_id) f
           LEFT JOIN (SELECT file_id, count(*) AS n_records, sum(CASE WHEN n_fields < n_header THEN 1 ELSE 0 END) AS n_short,
                             count(DISTINCT CASE WHEN ok THEN 'https://www.' || regexp_extract(company_website,
                                   '^(?:https?://)?(?:www[.])?([^/]*)', 1) END) AS n_websites
                      FROM bound_all GROUP BY file_id) r USING (file_id)"""
    ),
    "csv_arrival_stream": _with(
        """SELECT file_id, line_no, company_name, company_website, employee_size, location FROM raw
           WHERE file_id IN (SELECT file_id FROM upload_events
                             WHERE starts_with(event_name, 'ObjectCreated') AND file_id IS NOT NULL
                               AND ends_with(url_decode(replace(object_key, '+', ' ')), '.csv'))"""
    ),
    "fetch_pages": _with_parts(
        RECORDS,
        body="""SELECT w.company_website, p.html, p.fetched_at, coalesce(a.n_attempts, 0) AS n_attempts
                FROM (SELECT DISTINCT website AS company_website FROM cleaned) w
                LEFT JOIN (SELECT url, arg_max_null(html, (started_at, attempt_id)) AS html, max(started_at) AS fetched_at
                           FROM page_fetches WHERE http_status = 200 GROUP BY url) p ON p.url = w.company_website
                LEFT JOIN (SELECT url, count(DISTINCT attempt_id) AS n_attempts FROM page_fetches GROUP BY url) a
                       ON a.url = w.company_website""",
    ),
    "fetch_with_retry": _with_parts(
        ATTEMPTS,
        """page AS (SELECT DISTINCT attempt_id, html FROM page_fetches)""",
        body="""SELECT request_id, any_value(url) AS url, CAST(count(*) AS INTEGER) AS n_attempts,
                       coalesce(bool_or(http_status = 200), false) AS succeeded,
                       min(CASE WHEN http_status = 200 THEN attempt END) AS success_attempt,
                       arg_max_null(http_status, attempt) AS final_status, arg_max_null(error, attempt) AS final_error,
                       min(started_at) AS first_started_at,
                       arg_min_null(html, CASE WHEN http_status = 200 THEN attempt END) AS html
                FROM attempts JOIN page USING (attempt_id) GROUP BY request_id""",
    ),
    "retry_effectiveness": _with_parts(
        ATTEMPTS,
        body="""SELECT attempt, count(*) AS n_attempts, count(*) FILTER (WHERE http_status = 200) AS n_success,
                       count(*) FILTER (WHERE http_status = 200) / count(*) AS success_rate,
                       count(*) FILTER (WHERE http_status = 404) AS n_404,
                       count(*) FILTER (WHERE http_status IS NULL) AS n_timeout
                FROM attempts GROUP BY attempt""",
    ),
    "fetch_failure_report": _with_parts(
        ATTEMPTS,
        """reqs AS (SELECT request_id, url, coalesce(bool_or(http_status = 200), false) AS ok FROM attempts GROUP BY ALL)""",
        body="""SELECT r.url, r.n_requests, r.n_failed, r.n_failed / r.n_requests AS failure_rate,
                       a.last_status, a.last_error, a.n_timeouts
                FROM (SELECT url, count(*) AS n_requests, count(*) FILTER (WHERE NOT ok) AS n_failed FROM reqs GROUP BY url) r
                JOIN (SELECT url, arg_max_null(http_status, (started_at, attempt_id)) AS last_status,
                             arg_max_null(error, (started_at, attempt_id)) AS last_error,
                             count(*) FILTER (WHERE http_status IS NULL) AS n_timeouts
                      FROM attempts GROUP BY url) a USING (url)""",
    ),
    "refetch_candidates": _with_parts(
        ATTEMPTS,
        """reqs AS (SELECT request_id, url, min(started_at) AS started, coalesce(bool_or(http_status = 200), false) AS ok,
                           arg_max_null(http_status, attempt) AS last_status FROM attempts GROUP BY ALL)""",
        body="""SELECT url, arg_max_null(started, (started, request_id)) AS failed_at,
                       arg_max_null(last_status, (started, request_id)) AS last_status,
                       count(*) FILTER (WHERE NOT ok) AS n_failed_requests, bool_or(ok) AS ever_succeeded
                FROM reqs GROUP BY url HAVING NOT arg_max_null(ok, (started, request_id))""",
    ),
    "fetch_latency_percentiles": _with_parts(
        ATTEMPTS,
        body="""SELECT http_status, count(*) AS n,
                       CAST(list_sort(list(elapsed_ms))[CAST(ceil(0.5 * count(*)) AS INTEGER)] AS INTEGER) AS p50,
                       CAST(list_sort(list(elapsed_ms))[CAST(ceil(0.95 * count(*)) AS INTEGER)] AS INTEGER) AS p95,
                       CAST(list_sort(list(elapsed_ms))[CAST(ceil(0.99 * count(*)) AS INTEGER)] AS INTEGER) AS p99
                FROM attempts GROUP BY http_status""",
    ),
    "drop_failed_embeddings": """SELECT response_id, website, len(embedding) AS dims FROM embedding_responses
                                 WHERE embedding IS NOT NULL AND len(embedding) > 0""",
    "truncate_dimensions": """SELECT response_id, list_slice(CAST(embedding AS DOUBLE[]), 1, 256) AS vector,
                                     len(list_slice(embedding, 1, 256)) AS dims
                              FROM embedding_responses WHERE embedding IS NOT NULL AND len(embedding) > 0""",
    "l2_normalize": """SELECT response_id, norm, CASE WHEN norm = 0 THEN short ELSE list_transform(short, lambda x: x / norm) END AS vector
                       FROM (SELECT response_id, short, sqrt(list_sum(list_transform(short, lambda x: x * x))) AS norm
                             FROM (SELECT response_id, list_slice(CAST(embedding AS DOUBLE[]), 1, 256) AS short
                                   FROM embedding_responses WHERE embedding IS NOT NULL AND len(embedding) > 0))""",
    "latest_embedding_per_site": """
        WITH best AS (
            SELECT website, arg_max_null(response_id, (created_at, response_id)) FILTER (WHERE len(embedding) > 0) AS response_id,
                   count(*) AS n_responses
            FROM embedding_responses GROUP BY website),
        formed AS (
            SELECT r.*, list_slice(CAST(r.embedding AS DOUBLE[]), 1, 256) AS short FROM embedding_responses r),
        normed AS (SELECT *, sqrt(list_sum(list_transform(short, lambda x: x * x))) AS norm FROM formed)
        SELECT b.website, sha256(b.website) AS id, b.response_id, n.model, n.created_at,
               CASE WHEN n.norm = 0 THEN n.short ELSE list_transform(n.short, lambda x: x / n.norm) END AS vector, b.n_responses
        FROM best b JOIN normed n USING (response_id)""",
    "embedding_response_audit": """
        SELECT model, count(*) AS n,
               count(*) FILTER (WHERE embedding IS NULL) AS n_failed,
               count(*) FILTER (WHERE len(embedding) = 0) AS n_empty,
               count(*) FILTER (WHERE len(embedding) > 0 AND list_bool_and(list_transform(embedding, lambda x: x = 0))) AS n_zero,
               count(*) FILTER (WHERE len(embedding) > 0 AND len(embedding) <> 1536) AS n_wrong_dims,
               count(*) FILTER (WHERE len(embedding) = 1536 AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))) AS n_ok,
               count(DISTINCT website) AS n_websites
        FROM embedding_responses GROUP BY model""",
    "embedding_drift": """
        WITH formed AS (
            SELECT response_id, website, created_at, list_slice(CAST(embedding AS DOUBLE[]), 1, 256) AS short
            FROM embedding_responses WHERE embedding IS NOT NULL AND len(embedding) > 0),
        normed AS (SELECT *, sqrt(list_sum(list_transform(short, lambda x: x * x))) AS n0 FROM formed),
        unit AS (SELECT *, CASE WHEN n0 = 0 THEN short ELSE list_transform(short, lambda x: x / n0) END AS v FROM normed),
        with_norm AS (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS nv FROM unit),
        paired AS (
            SELECT website, response_id, v, nv,
                   lag(response_id) OVER w AS prev_response_id, lag(v) OVER w AS pv, lag(nv) OVER w AS pnv
            FROM with_norm WINDOW w AS (PARTITION BY website ORDER BY created_at, response_id))
        SELECT website, response_id, prev_response_id,
               CASE WHEN nv = 0 OR pnv = 0 OR len(v) <> len(pv) THEN NULL
                    ELSE list_sum(list_transform(list_zip(v, pv), lambda p: p[1] * p[2])) / (nv * pnv) END AS cosine
        FROM paired WHERE prev_response_id IS NOT NULL""",
    "embedding_drift_by_model": """
        WITH formed AS (
            SELECT response_id, website, model, created_at, list_slice(CAST(embedding AS DOUBLE[]), 1, 256) AS short
            FROM embedding_responses WHERE embedding IS NOT NULL AND len(embedding) > 0),
        normed AS (SELECT *, sqrt(list_sum(list_transform(short, lambda x: x * x))) AS n0 FROM formed),
        unit AS (SELECT *, CASE WHEN n0 = 0 THEN short ELSE list_transform(short, lambda x: x / n0) END AS v FROM normed),
        with_norm AS (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS nv FROM unit),
        paired AS (
            SELECT website, response_id, model, v, nv, lag(model) OVER w AS prev_model,
                   lag(response_id) OVER w AS prev_response_id, lag(v) OVER w AS pv, lag(nv) OVER w AS pnv
            FROM with_norm WINDOW w AS (PARTITION BY website ORDER BY created_at, response_id)),
        scored AS (SELECT website, prev_model, model,
               CASE WHEN nv = 0 OR pnv = 0 OR len(v) <> len(pv) THEN NULL
                    ELSE list_sum(list_transform(list_zip(v, pv), lambda p: p[1] * p[2])) / (nv * pnv) END AS cosine
        FROM paired WHERE prev_response_id IS NOT NULL)
        SELECT prev_model, model, count(*) AS n_pairs, count(cosine) AS n_scored, avg(cosine) AS mean_cosine,
               min(cosine) AS min_cosine, count(DISTINCT website) AS n_websites
        FROM scored GROUP BY prev_model, model""",
    "website_id": """
        SELECT 'catalog' AS source, id, company_website AS website, sha256(company_website) AS computed_id,
               coalesce(sha256(company_website) = id, false) AS matches FROM catalog_rows
        UNION ALL
        SELECT 'index', id, metadata.company_website, sha256(metadata.company_website),
               coalesce(sha256(metadata.company_website) = id, false) FROM index_vectors""",
    "store_consistency": """
        SELECT coalesce(i.id, c.id) AS id,
               CASE WHEN c.id IS NULL THEN 'index_only' WHEN i.id IS NULL THEN 'catalog_only' ELSE 'metadata_differs' END AS status,
               coalesce(c.company_website, i.metadata.company_website) AS website
        FROM index_vectors i FULL OUTER JOIN catalog_rows c ON i.id = c.id
        WHERE c.id IS NULL OR i.id IS NULL
           OR i.metadata.company_name IS DISTINCT FROM c.company_name
           OR i.metadata.company_website IS DISTINCT FROM c.company_website
           OR i.metadata.employee_size IS DISTINCT FROM c.employee_size
           OR i.metadata.location IS DISTINCT FROM c.location""",
    "vector_store_audit": """
        SELECT batch_id, count(*) AS n,
               count(*) FILTER (WHERE len(vector) <> 256) AS n_wrong_dims,
               count(*) FILTER (WHERE list_bool_and(list_transform(vector, lambda x: x = 0))) AS n_zero,
               count(*) FILTER (WHERE NOT list_bool_and(list_transform(vector, lambda x: x = 0))
                                AND abs(sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) - 1) > 0.001)
                 AS n_not_unit,
               count(*) FILTER (WHERE metadata.company_name IS NULL OR metadata.company_website IS NULL
                                OR metadata.employee_size IS NULL OR metadata.location IS NULL) AS n_null_metadata,
               min(written_at) AS first_written_at, max(written_at) AS last_written_at
        FROM index_vectors GROUP BY batch_id""",
    "rebuild_catalog_from_vectors": """
        SELECT i.id, i.metadata.company_name AS company_name, i.metadata.company_website AS company_website,
               i.metadata.employee_size AS employee_size, i.metadata.location AS location, i.written_at AS updated_at
        FROM index_vectors i ANTI JOIN catalog_rows c ON c.id = i.id""",
    "duplicate_vectors": """
        WITH v AS (SELECT id, list_transform(vector, lambda x: x + 0.0) AS vv FROM index_vectors),
        g AS (SELECT vv, count(*) AS n_same, min(id) AS group_id FROM v GROUP BY vv HAVING count(*) >= 2)
        SELECT v.id, g.n_same, g.group_id, list_bool_and(list_transform(v.vv, lambda x: x = 0)) AS all_zero
        FROM v JOIN g USING (vv)""",
    "upsert_vectors": """
        WITH best AS (
            SELECT website, arg_max_null(response_id, (created_at, response_id)) AS response_id
            FROM embedding_responses WHERE embedding IS NOT NULL AND len(embedding) > 0 GROUP BY website),
        formed AS (
            SELECT sha256(r.website) AS id, list_slice(CAST(r.embedding AS DOUBLE[]), 1, 256) AS short
            FROM embedding_responses r JOIN best USING (response_id)),
        normed AS (SELECT id, short, sqrt(list_sum(list_transform(short, lambda x: x * x))) AS n0 FROM formed),
        batch AS (
            SELECT n.id, CASE WHEN n0 = 0 THEN short ELSE list_transform(short, lambda x: x / n0) END AS vector,
                   {'company_name': c.company_name, 'company_website': c.company_website,
                    'employee_size': c.employee_size, 'location': c.location} AS metadata
            FROM normed n LEFT JOIN catalog_rows c USING (id) WHERE len(short) = 256)
        SELECT id, vector, metadata, true AS from_batch FROM batch
        UNION ALL
        SELECT id, CAST(vector AS DOUBLE[]), metadata, false FROM index_vectors WHERE id NOT IN (SELECT id FROM batch)""",
    "file_event_decode": """
        SELECT event_id, event_time, event_name, bucket,
               url_decode(replace(object_key, '+', ' ')) AS object_key, file_id,
               starts_with(event_name, 'ObjectCreated') AND ends_with(url_decode(replace(object_key, '+', ' ')), '.csv') AS is_csv
        FROM (SELECT DISTINCT * FROM upload_events)""",
    "upload_manifest": """
        WITH a AS (
            SELECT file_id, arg_min_null(bucket, (event_time, event_id)) AS bucket,
                   arg_min_null(url_decode(replace(object_key, '+', ' ')), (event_time, event_id)) AS object_key,
                   min(event_time) AS first_event_time, count(DISTINCT event_id) AS n_events
            FROM upload_events
            WHERE starts_with(event_name, 'ObjectCreated') AND file_id IS NOT NULL
              AND ends_with(url_decode(replace(object_key, '+', ' ')), '.csv')
            GROUP BY file_id)
        SELECT *, CAST(row_number() OVER (ORDER BY first_event_time, file_id) AS INTEGER) AS arrival_rank FROM a""",
    "late_upload_events": """
        WITH e AS (SELECT DISTINCT event_id, event_time, object_key FROM upload_events),
        p AS (SELECT *, max(event_time) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM e)
        SELECT event_id, event_time, prior_max,
               CAST(floor((epoch_us(prior_max) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_s, object_key
        FROM p WHERE prior_max IS NOT NULL AND epoch_us(prior_max) - epoch_us(event_time) > CAST(3600000000 AS BIGINT)""",
    "message_redeliveries": _with_parts(
        MESSAGES,
        body="""SELECT message_id, queue, sent_at, first_received_at, last_received_at, deliveries, log_rows,
                       deliveries >= 3 AS poison FROM msgs""",
    ),
    "message_decode": _with_parts(
        MESSAGES,
        body="""SELECT message_id, queue, id, company_name, company_website, employee_size, location, scraped_text, embeddings
                FROM valid""",
    ),
    "dead_letter_messages": _with_parts(
        MESSAGES,
        body="SELECT message_id, queue, reason, deliveries, raw_body AS body FROM checked WHERE reason IS NOT NULL",
    ),
    "vector_records": _with_parts(
        MESSAGES,
        body="""SELECT message_id, sha256(company_website) AS id, embeddings AS vector,
                       {'company_name': company_name, 'company_website': company_website,
                        'employee_size': employee_size, 'location': location} AS metadata
                FROM valid WHERE queue = 'index'""",
    ),
    "metadata_records": _with_parts(
        MESSAGES,
        body="""SELECT message_id, sha256(company_website) AS id, company_name, company_website, employee_size, location
                FROM valid WHERE queue = 'index'""",
    ),
    "upsert_metadata": _with_parts(
        MESSAGES,
        """batch AS (
            SELECT sha256(company_website) AS id,
                   arg_max_null(company_name, (sent_at, message_id)) AS company_name,
                   arg_max_null(company_website, (sent_at, message_id)) AS company_website,
                   arg_max_null(employee_size, (sent_at, message_id)) AS employee_size,
                   arg_max_null(location, (sent_at, message_id)) AS location
            FROM valid WHERE queue = 'index' GROUP BY 1)""",
        body="""SELECT *, true AS from_batch FROM batch
                UNION ALL
                SELECT id, company_name, company_website, employee_size, location, false FROM catalog_rows
                WHERE id NOT IN (SELECT id FROM batch)""",
    ),
    "index_company_vectors": _with_parts(
        MESSAGES,
        """batch AS (
            SELECT sha256(company_website) AS id,
                   arg_max_null(embeddings, (sent_at, message_id)) AS vector,
                   arg_max_null(company_name, (sent_at, message_id)) AS company_name,
                   arg_max_null(company_website, (sent_at, message_id)) AS company_website,
                   arg_max_null(employee_size, (sent_at, message_id)) AS employee_size,
                   arg_max_null(location, (sent_at, message_id)) AS location
            FROM valid WHERE queue = 'index' GROUP BY 1)""",
        body="""SELECT *, true AS from_batch FROM batch
                UNION ALL
                SELECT id, CAST(vector AS DOUBLE[]), metadata.company_name, metadata.company_website,
                       metadata.employee_size, metadata.location, false
                FROM index_vectors WHERE id NOT IN (SELECT id FROM batch)""",
    ),
    "catalog_company_metadata": _with_parts(
        MESSAGES,
        """batch AS (
            SELECT id, arg_max_null(company_name, (sent_at, message_id)) AS company_name,
                   arg_max_null(company_website, (sent_at, message_id)) AS company_website,
                   arg_max_null(employee_size, (sent_at, message_id)) AS employee_size,
                   arg_max_null(location, (sent_at, message_id)) AS location
            FROM valid WHERE queue = 'catalog' GROUP BY id)""",
        body="""SELECT *, true AS from_batch FROM batch
                UNION ALL
                SELECT id, company_name, company_website, employee_size, location, false FROM catalog_rows
                WHERE id NOT IN (SELECT id FROM batch)""",
    ),
    "stage_funnel": """
        WITH m AS (SELECT message_id, any_value(queue) AS queue, any_value(body) AS body, min(sent_at) AS sent_at
                   FROM queue_messages GROUP BY message_id),
        j AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM m),
        o AS (SELECT * REPLACE (CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body) FROM j),
        v AS (SELECT *, body ->> '$.company_website' AS company_website FROM o
              WHERE json_type(body, '$.company_website') = 'VARCHAR')
        SELECT company_website, bool_or(queue = 'scrape') AS in_scrape, bool_or(queue = 'embed') AS in_embed,
               bool_or(queue = 'index') AS in_index, bool_or(queue = 'catalog') AS in_catalog,
               CASE WHEN bool_or(queue = 'catalog') THEN 'catalog' WHEN bool_or(queue = 'index') THEN 'index'
                    WHEN bool_or(queue = 'embed') THEN 'embed' WHEN bool_or(queue = 'scrape') THEN 'scrape' END AS furthest,
               count(*) AS n_messages, max(sent_at) AS last_sent_at
        FROM v GROUP BY company_website""",
    "queue_delivery_latency": """
        WITH m AS (SELECT message_id, any_value(queue) AS queue,
                          CAST(floor((epoch_us(min(received_at)) - epoch_us(min(sent_at))) / 1000) AS BIGINT) AS w
                   FROM queue_messages GROUP BY message_id)
        SELECT queue, count(*) AS n_messages,
               list_sort(list(w))[CAST(ceil(0.5 * count(*)) AS INTEGER)] AS p50_ms,
               list_sort(list(w))[CAST(ceil(0.95 * count(*)) AS INTEGER)] AS p95_ms,
               list_sort(list(w))[CAST(ceil(0.99 * count(*)) AS INTEGER)] AS p99_ms
        FROM m GROUP BY queue""",
    "queue_volume_by_hour_stream": """
        SELECT queue, date_trunc('hour', sent_at) AS window_start, count(DISTINCT message_id) AS n_messages,
               count(DISTINCT (message_id, receive_count)) AS n_deliveries
        FROM queue_messages GROUP BY ALL""",
    "collapse_whitespace": f"""
        WITH m AS (SELECT message_id, any_value(body) AS body FROM queue_messages WHERE queue = 'embed' GROUP BY message_id),
        t AS (SELECT message_id, body ->> '$.scraped_text' AS s FROM m
              WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.scraped_text') = 'VARCHAR'),
        c AS (SELECT message_id, s, regexp_replace(regexp_replace(s, '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS text FROM t)
        SELECT message_id, text, text <> s AS changed FROM c""",
}

QUERIES["stream_catalog_upsert"] = QUERIES["catalog_company_metadata"].replace("AS from_batch", "AS from_stream")

QUERIES["stream_vector_upsert"] = (
    "WITH upserted AS (" + QUERIES["index_company_vectors"] + ")\n"
    "SELECT id, vector, {'company_name': company_name, 'company_website': company_website,"
    " 'employee_size': employee_size, 'location': location} AS metadata, from_batch AS from_stream FROM upserted"
)

#: The latest cleaned record of each website by file and line, for jobs that attach pages to it.
LATEST_RECORD_BY_POSITION = _with_parts(
    RECORDS,
    body="""SELECT sha256(website) AS id, arg_max_null(company_name, (file_id, line_no)) AS company_name,
                   website AS company_website, arg_max_null(size, (file_id, line_no)) AS employee_size,
                   arg_max_null(loc, (file_id, line_no)) AS location
            FROM cleaned GROUP BY website""",
)
