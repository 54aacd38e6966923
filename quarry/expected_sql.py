"""What the jobs in `quarry.queries` return, stated as DuckDB SQL.

Each constant is one SQL query over the input tables registered as views
under their own names (dump_lines, predicate_lists, lookup_terms,
date_windows). The tests run them in DuckDB and compare the results with the
Spark jobs row for row. They are built from the shared fragments below so
that every query states the same parsing, cleaning and naming rules.
"""

from __future__ import annotations

from quarry.functions.terms import MAX_CHARS, NAMESPACE, TITLE_PREDICATE

NS_OPEN = "<" + NAMESPACE
_N = len(NS_OPEN)
_SURROGATE = "BETWEEN 55296 AND 57343"
_BAD = "'�'"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _hex(x: str) -> str:
    return f"('0x' || {x})::BIGINT"


def _compact(x: str) -> str:
    return (
        f"CASE WHEN starts_with({x}, {_q(NS_OPEN)}) THEN {x}[{_N + 1}:length({x}) - 1] "
        f"WHEN starts_with({x}, '<') THEN {x}[2:length({x}) - 1] ELSE {x} END"
    )


def _ns_id(x: str) -> str:
    return f"CASE WHEN starts_with({x}, {_q(NS_OPEN)}) THEN {x}[{_N + 1}:length({x}) - 1] END"


def _closed(x: str) -> str:
    return f"(starts_with({x}, '\"') AND strpos({x}[2:], '\"') > 0)"


def _open(x: str) -> str:
    return f"(starts_with({x}, '\"') AND strpos({x}[2:], '\"') = 0)"


def _text(x: str) -> str:
    return f"regexp_extract({x}, '(?s)^\"(.*)\"', 1)"


def _suffix(x: str) -> str:
    return f"regexp_extract({x}, '(?s)^\".*\"(.*)$', 1)"


_ESC_RE = (
    r"(?s)\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
    r"|\\U[0-9a-fA-F]{8}|\\u[0-9a-fA-F]{4}|\\.|\\$|[^\\]+"
)
_KEY_RE = r"(?s)\$[dD][89abAB][0-9a-fA-F]{2}\$[dD][c-fC-F][0-9a-fA-F]{2}|\$[0-9a-fA-F]{4}|[^$]+|\$"


def _unescape(x: str) -> str:
    pair = f"chr((65536 + ({_hex('t[3:6]')} - 55296) * 1024 + ({_hex('t[9:12]')} - 56320))::INTEGER)"
    big = (
        f"CASE WHEN {_hex('t[3:10]')} > 1114111 OR {_hex('t[3:10]')} {_SURROGATE} THEN {_BAD} "
        f"ELSE chr({_hex('t[3:10]')}::INTEGER) END"
    )
    small = f"CASE WHEN {_hex('t[3:6]')} {_SURROGATE} THEN {_BAD} ELSE chr({_hex('t[3:6]')}::INTEGER) END"
    token = (
        "CASE WHEN NOT starts_with(t, '\\') THEN t "
        f"WHEN length(t) = 12 AND starts_with(t, '\\u') THEN {pair} "
        f"WHEN length(t) = 10 AND starts_with(t, '\\U') THEN {big} "
        f"WHEN length(t) = 6 AND starts_with(t, '\\u') THEN {small} "
        "WHEN t = '\\n' THEN chr(10) WHEN t = '\\t' THEN chr(9) WHEN t = '\\r' THEN chr(13) "
        f"WHEN t = '\\u' OR t = '\\U' THEN {_BAD} "
        "WHEN t = '\\' THEN t ELSE t[2:] END"
    )
    return (
        f"CASE WHEN contains({x}, '\\') THEN array_to_string(list_transform("
        f"regexp_extract_all({x}, {_q(_ESC_RE)}), lambda t: {token}), '') ELSE {x} END"
    )


def _decode_units(x: str) -> str:
    pair = f"chr((65536 + ({_hex('t[2:5]')} - 55296) * 1024 + ({_hex('t[7:10]')} - 56320))::INTEGER)"
    unit = f"CASE WHEN {_hex('t[2:5]')} {_SURROGATE} THEN {_BAD} ELSE chr({_hex('t[2:5]')}::INTEGER) END"
    token = f"CASE WHEN NOT starts_with(t, '$') OR t = '$' THEN t WHEN length(t) = 10 THEN {pair} ELSE {unit} END"
    return (
        f"CASE WHEN contains({x}, '$') THEN array_to_string(list_transform("
        f"regexp_extract_all({x}, {_q(_KEY_RE)}), lambda t: {token}), '') ELSE {x} END"
    )


def _title(x: str) -> str:
    return f"replace({_decode_units(_unescape(x))}, '_', ' ')"


def _normalize(x: str) -> str:
    return f"regexp_replace(replace({x}, chr(1), ''), '\\r\\n?', chr(10), 'g')"


def _nullif(x: str) -> str:
    return f"nullif({x}, '')"


_LISTS = (
    "lists AS (SELECT list_name, line_no, "
    "regexp_replace(entry, '^[\\s\\p{Z}\\x0B\\x{85}]+|[\\s\\p{Z}\\x0B\\x{85}]+$', '', 'g') AS entry "
    "FROM predicate_lists), "
    "clean_lists AS (SELECT * FROM lists WHERE entry <> '')"
)
_TRIPLES = (
    "parts AS (SELECT pos, string_split(value, chr(9)) AS f FROM dump_lines), "
    "triples AS (SELECT pos, f[1] AS s, f[2] AS p, f[3] AS o FROM parts WHERE len(f) >= 3)"
)
_NAMES = (
    "title_lines AS (SELECT pos, " + _ns_id("s") + " AS id, o FROM triples "
    f"WHERE p = {_q(TITLE_PREDICATE)} AND starts_with(s, {_q(NS_OPEN)})), "
    "first_titles AS (SELECT id, min(pos) AS pos, arg_min(" + _text("o") + ", pos) AS title "
    "FROM title_lines WHERE " + _closed("o") + " GROUP BY id), "
    "names AS (SELECT id, nullif(" + _title("title") + ", '') AS name FROM first_titles)"
)
_DATE_PREDICATES = (
    "date_predicates AS (SELECT DISTINCT CASE WHEN starts_with(entry, '<') AND ends_with(entry, '>') "
    "THEN entry ELSE '<' || entry || '>' END AS p FROM clean_lists WHERE list_name = 'dates')"
)
_DENY = "deny AS (SELECT DISTINCT entry AS p FROM clean_lists WHERE list_name = 'exclude')"


def _domain(list_name: str, english_only: bool = True, empty_to_null: bool = True) -> str:
    lang = (
        " AND NOT (" + _closed("o") + " AND starts_with(" + _suffix("o") + ", '@') AND " + _suffix("o") + " <> '@en')"
        if english_only else ""
    )
    obj = (
        "CASE WHEN " + _ns_id("o") + " IS NOT NULL THEN " + _ns_id("o")
        + " WHEN starts_with(o, '<') THEN " + _compact("o")
        + " WHEN " + _closed("o") + " THEN left(" + _normalize(_unescape(_text("o"))) + f", {MAX_CHARS})"
        + " ELSE o END"
    )
    fin = _nullif if empty_to_null else (lambda c: c)
    return (
        f"prefixes AS (SELECT DISTINCT entry FROM clean_lists WHERE list_name = '{list_name}'), "
        "chosen AS (SELECT pos, s, p, o FROM triples t WHERE EXISTS (SELECT 1 FROM prefixes x WHERE starts_with(t.p, x.entry)) "
        "AND NOT " + _open("o") + lang + "), "
        "facts AS (SELECT pos, " + _compact("s") + " AS subject, " + _compact("p") + " AS predicate, "
        + obj + " AS object, " + _ns_id("o") + " AS entity_id FROM chosen), "
        "domain AS (SELECT f.pos, " + ", ".join(fin(c) + f" AS {n}" for c, n in (
            ("f.subject", "subject"), ("f.predicate", "predicate"), ("f.object", "object"),
            ("sn.name", "subject_name"), ("obn.name", "object_name"))) +
        " FROM facts f LEFT JOIN names sn ON sn.id = f.subject LEFT JOIN names obn ON obn.id = f.entity_id)"
    )


_EVENTS = (
    "events_t AS (SELECT t.pos, nullif(" + _text("t.o") + ", '') AS date, " + _compact("t.s") + " AS subject, "
    + _compact("t.p") + " AS predicate FROM triples t JOIN date_predicates d ON t.p = d.p WHERE " + _closed("t.o") + "), "
    "events_named AS (SELECT e.pos, e.date, nullif(e.subject, '') AS subject, nullif(e.predicate, '') AS predicate, "
    "n.name AS subject_name FROM events_t e LEFT JOIN names n ON n.id = e.subject)"
)


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


PARSED_TRIPLES_SQL = _with(_TRIPLES) + "SELECT pos, s, p, o FROM triples"

MALFORMED_LINES_SQL = (
    "SELECT pos, value FROM dump_lines WHERE NOT starts_with(value, '#') "
    "AND NOT regexp_matches(value, '^[ \\t]*$') AND len(string_split(value, chr(9))) < 3"
)

CLEAN_LISTS_SQL = _with(_LISTS) + "SELECT list_name, line_no, entry FROM clean_lists"

LINE_COUNT_SQL = "SELECT count(*) AS lines FROM dump_lines"

COMPACTED_TERMS_SQL = (
    _with(_TRIPLES) + "SELECT pos, " + _compact("s") + " AS subject, " + _compact("p") + " AS predicate, "
    + _compact("o") + " AS object FROM triples"
)

CLASSIFIED_OBJECTS_SQL = _with(_TRIPLES) + (
    "SELECT pos, CASE WHEN " + _ns_id("o") + " IS NOT NULL THEN 'entity' WHEN starts_with(o, '<') THEN 'iri' "
    "WHEN " + _closed("o") + " THEN 'literal' ELSE 'other' END AS kind, "
    "CASE WHEN " + _ns_id("o") + " IS NOT NULL THEN " + _ns_id("o") + " WHEN starts_with(o, '<') THEN " + _compact("o")
    + " WHEN " + _closed("o") + " THEN " + _text("o") + " ELSE o END AS value, "
    + _ns_id("o") + " AS entity_id, "
    "CASE WHEN " + _closed("o") + " AND starts_with(" + _suffix("o") + ", '@') THEN " + _suffix("o") + "[2:] END AS lang "
    "FROM triples WHERE NOT " + _open("o")
)

_LITERALS = "literals AS (SELECT pos, " + _text("o") + " AS raw FROM triples WHERE " + _closed("o") + ")"

UNESCAPED_LITERALS_SQL = _with(_TRIPLES, _LITERALS) + "SELECT pos, " + _unescape("raw") + " AS value FROM literals"

NORMALIZED_LITERALS_SQL = (
    _with(_TRIPLES, _LITERALS) + "SELECT pos, " + _normalize(_unescape("raw")) + " AS value FROM literals"
)

TRUNCATED_LITERALS_SQL = _with(_TRIPLES, _LITERALS) + (
    "SELECT pos, left(v, " + str(MAX_CHARS) + ") AS value, length(v) > " + str(MAX_CHARS) + " AS truncated FROM ("
    "SELECT pos, " + _normalize(_unescape("raw")) + " AS v FROM literals)"
)

DECODED_TITLES_SQL = _with(_TRIPLES) + (
    "SELECT pos, " + _ns_id("s") + " AS id, " + _title(_text("o")) + " AS name FROM triples "
    f"WHERE p = {_q(TITLE_PREDICATE)} AND starts_with(s, {_q(NS_OPEN)}) AND " + _closed("o")
)

DATES_SQL = _with(_LISTS, _TRIPLES, _DATE_PREDICATES) + (
    "SELECT t.pos, " + _text("t.o") + " AS date FROM triples t JOIN date_predicates d ON t.p = d.p WHERE " + _closed("t.o")
)

NOT_DENIED_TRIPLES_SQL = _with(_LISTS, _TRIPLES, _DENY) + "SELECT pos, s, p, o FROM triples WHERE p NOT IN (SELECT p FROM deny)"

DATE_PREDICATE_TRIPLES_SQL = _with(_LISTS, _TRIPLES, _DATE_PREDICATES) + (
    "SELECT pos, s, p, o FROM triples WHERE p IN (SELECT p FROM date_predicates)"
)

PEOPLE_PREFIX_TRIPLES_SQL = _with(_LISTS, _TRIPLES) + (
    "SELECT pos, s, p, o FROM triples t WHERE EXISTS (SELECT 1 FROM clean_lists x "
    "WHERE x.list_name = 'people' AND starts_with(t.p, x.entry))"
)

ENGLISH_OR_UNTAGGED_TRIPLES_SQL = _with(_TRIPLES) + (
    "SELECT pos, s, p, o FROM triples WHERE NOT (" + _closed("o") + " AND starts_with(" + _suffix("o")
    + ", '@') AND " + _suffix("o") + " <> '@en')"
)

LITERAL_TRIPLES_SQL = _with(_TRIPLES) + "SELECT pos, s, p, o FROM triples WHERE " + _closed("o")

SKIMMED_LINES_SQL = (
    "SELECT pos, value FROM (SELECT pos, value, string_split(value, chr(9)) AS f FROM dump_lines) "
    "WHERE len(f) >= 3 AND f[2] IN ("
    "'<http://kb.example.org/ns/people.person.date_of_birth>', '<http://kb.example.org/key/wiki.en_title>', "
    "'<http://kb.example.org/ns/book.author.website>')"
)

TOPIC_LINES_SQL = (
    "SELECT t.term_id, d.pos, d.value FROM lookup_terms t JOIN dump_lines d "
    "ON contains(d.value, '<' || t.term || '>') WHERE t.kind = 'topic'"
)

SUBJECT_LINES_SQL = (
    "SELECT t.term_id, d.pos, d.value FROM lookup_terms t JOIN dump_lines d "
    "ON starts_with(d.value, '<' || t.term || '>') WHERE t.kind = 'subject'"
)

PROPERTY_LINES_SQL = (
    "SELECT t.term_id, d.pos, d.value FROM lookup_terms t JOIN dump_lines d "
    "ON contains(d.value, t.term) WHERE t.kind = 'property'"
)

_STRIP = (
    "regexp_replace(replace(value, " + _q(NAMESPACE.rstrip("/")) + ", ''), '[ \\t\\r]*\\.[ \\t\\r]*$', '')"
)

STRIPPED_LINES_SQL = "SELECT pos, " + _STRIP + " AS value FROM dump_lines"

STRIPPED_PROPERTY_LINES_SQL = (
    "SELECT term_id, pos, " + _STRIP + " AS value FROM (" + PROPERTY_LINES_SQL + ")"
)

PROPERTY_LINE_COUNTS_SQL = (
    "SELECT t.term_id, count(d.pos) AS lines FROM lookup_terms t LEFT JOIN dump_lines d "
    "ON contains(d.value, t.term) WHERE t.kind = 'property' GROUP BY t.term_id"
)

FIRST_TITLES_SQL = _with(_TRIPLES, _NAMES) + "SELECT id, pos, title FROM first_titles"

NAMES_SQL = _with(_TRIPLES, _NAMES) + "SELECT id, name FROM names"

SUBJECT_NAMES_SQL = _with(_TRIPLES, _NAMES) + (
    "SELECT t.pos, " + _compact("t.s") + " AS subject, n.name AS subject_name FROM triples t "
    "LEFT JOIN names n ON n.id = " + _compact("t.s")
)

OBJECT_NAMES_SQL = _with(_TRIPLES, _NAMES) + (
    "SELECT t.pos, " + _ns_id("t.o") + " AS entity_id, n.name AS object_name FROM triples t "
    "LEFT JOIN names n ON n.id = " + _ns_id("t.o")
)

_DOMAIN_COLS = "subject, predicate, object, subject_name, object_name"

PEOPLE_SQL = _with(_LISTS, _TRIPLES, _NAMES, _domain("people")) + f"SELECT {_DOMAIN_COLS} FROM domain"

LOCATIONS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _domain("locations")) + f"SELECT {_DOMAIN_COLS} FROM domain"

PEOPLE_ALL_LANGUAGES_SQL = (
    _with(_LISTS, _TRIPLES, _NAMES, _domain("people", english_only=False)) + f"SELECT {_DOMAIN_COLS} FROM domain"
)

_EVENT_COLS = "date, subject, predicate, subject_name"

EVENTS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _DATE_PREDICATES, _EVENTS) + f"SELECT {_EVENT_COLS} FROM events_named"

SORTED_EVENTS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _DATE_PREDICATES, _EVENTS) + (
    "SELECT row_number() OVER (ORDER BY date ASC NULLS LAST, subject ASC NULLS FIRST, predicate ASC NULLS FIRST) AS seq, "
    f"{_EVENT_COLS} FROM events_named"
)

MARCH_1986_EVENTS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _DATE_PREDICATES, _EVENTS) + (
    f"SELECT {_EVENT_COLS} FROM events_named WHERE date >= '1986-03' AND date < '1986-04'"
)

_WINDOW_MATCHES = (
    "matches AS (SELECT w.window_id, e.date, e.subject, e.predicate, e.subject_name FROM date_windows w "
    "JOIN events_named e ON e.date >= w.lo AND e.date < w.hi AND (NOT w.named_only OR e.subject_name IS NOT NULL))"
)

WINDOW_EVENTS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _DATE_PREDICATES, _EVENTS, _WINDOW_MATCHES) + (
    "SELECT window_id, date, subject, predicate, subject_name FROM matches"
)

WINDOW_EVENT_COUNTS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _DATE_PREDICATES, _EVENTS, _WINDOW_MATCHES) + (
    "SELECT w.window_id, count(m.window_id) AS events, count(m.subject_name) AS named "
    "FROM date_windows w LEFT JOIN matches m ON m.window_id = w.window_id GROUP BY w.window_id"
)

LINE_FIELD_HISTOGRAM_SQL = (
    "SELECT regexp_extract(value, '^[ \\t]*[^ \\t]+[ \\t]+([^ \\t]+)', 1) AS predicate, count(*) AS n "
    "FROM dump_lines GROUP BY 1"
)

TOP_TRIPLE_PREDICATES_SQL = _with(_TRIPLES) + (
    "SELECT row_number() OVER (ORDER BY n DESC, predicate ASC NULLS FIRST) AS rank, predicate, n FROM ("
    "SELECT p AS predicate, count(*) AS n FROM triples GROUP BY p) ORDER BY n DESC, predicate ASC NULLS FIRST LIMIT 15"
)


def _top_domain(list_name: str) -> str:
    return _with(_LISTS, _TRIPLES, _NAMES, _domain(list_name)) + (
        "SELECT row_number() OVER (ORDER BY n DESC, predicate ASC NULLS FIRST) AS rank, predicate, n FROM ("
        "SELECT predicate, count(*) AS n FROM domain GROUP BY predicate) "
        "ORDER BY n DESC, predicate ASC NULLS FIRST LIMIT 15"
    )


TOP_PEOPLE_PREDICATES_SQL = _top_domain("people")
TOP_LOCATION_PREDICATES_SQL = _top_domain("locations")


def _share(c: str) -> str:
    return f"round(100.0 * count({c})::DOUBLE / nullif(count(*), 0), 1)"


NAME_COVERAGE_SQL = (
    _with(_LISTS, _TRIPLES, _NAMES, _domain("people"))
    + "SELECT 'people' AS \"table\", " + _share("subject_name") + " AS pct_subject_named, "
    + _share("object_name") + " AS pct_object_named FROM domain UNION ALL "
    + "SELECT * FROM (" + _with(_LISTS, _TRIPLES, _NAMES, _domain("locations"))
    + "SELECT 'locations', " + _share("subject_name") + ", " + _share("object_name") + " FROM domain)"
)


def _spot(list_name: str, subject: str) -> str:
    order = "predicate ASC NULLS FIRST, object ASC NULLS FIRST, object_name ASC NULLS FIRST"
    return _with(_LISTS, _TRIPLES, _NAMES, _domain(list_name)) + (
        f"SELECT row_number() OVER (ORDER BY {order}) AS rank, predicate, object, subject_name, object_name FROM ("
        f"SELECT predicate, left(object, 60) AS object, subject_name, object_name FROM domain WHERE subject = {_q(subject)}) "
        f"ORDER BY {order} LIMIT 15"
    )


PERSON_SPOT_CHECK_SQL = _spot("people", "m.0yq0")
COUNTRY_SPOT_CHECK_SQL = _spot("locations", "m.0y9j")

SUBJECTS_SPOT_CHECK_SQL = _with(_LISTS, _TRIPLES, _NAMES, _domain("people")) + (
    "SELECT term_id, rank, predicate, object, subject_name, object_name FROM ("
    "SELECT t.term_id, row_number() OVER (PARTITION BY t.term_id ORDER BY d.predicate ASC NULLS FIRST, "
    "left(d.object, 60) ASC NULLS FIRST, d.object_name ASC NULLS FIRST) AS rank, d.predicate, "
    "left(d.object, 60) AS object, d.subject_name, d.object_name FROM lookup_terms t JOIN domain d "
    f"ON d.subject = CASE WHEN starts_with(t.term, {_q(NAMESPACE)}) THEN t.term[{len(NAMESPACE) + 1}:] ELSE t.term END "
    "WHERE t.kind = 'subject') WHERE rank <= 15"
)

_LINE_NUMBERS = "numbered AS (SELECT row_number() OVER (ORDER BY pos) AS line_no, pos, value FROM dump_lines)"

PEEKED_LINES_SQL = _with(_LINE_NUMBERS) + "SELECT line_no, value FROM numbered WHERE line_no BETWEEN 1000 AND 1025"

SUBJECT_BLOCKS_SQL = _with(
    _LINE_NUMBERS,
    "data AS (SELECT line_no, pos, regexp_extract(value, '^[ \\t]*([^ \\t]+)', 1) AS subject FROM numbered "
    "WHERE NOT starts_with(value, '#') AND NOT regexp_matches(value, '^[ \\t\\r]*$'))",
    "seq AS (SELECT *, row_number() OVER (ORDER BY pos) AS n, lag(subject) OVER (ORDER BY pos) AS prev FROM data)",
    "starts AS (SELECT * FROM seq WHERE prev IS NULL OR prev <> subject)",
    "firsts AS (SELECT subject, min(n) AS first_n FROM starts GROUP BY subject)",
    "viol AS (SELECT s.n, s.line_no, s.subject FROM starts s JOIN firsts f USING (subject) WHERE s.n > f.first_n "
    "ORDER BY s.n LIMIT 1)",
) + (
    "SELECT CASE WHEN (SELECT count(*) FROM viol) > 0 THEN 'not_sorted' WHEN (SELECT count(*) FROM data) > 0 "
    "THEN 'sorted' ELSE 'no_data' END AS status, "
    "COALESCE((SELECT n - 1 FROM viol), (SELECT count(*) FROM data)) AS triples, "
    "(SELECT line_no FROM viol) AS line_no, (SELECT subject FROM viol) AS subject"
)

_DENY_COUNTS = (
    "deny_counts AS (SELECT d.p AS predicate, count(t.pos) AS lines FROM deny d LEFT JOIN triples t ON t.p = d.p "
    "GROUP BY d.p)"
)

DENIED_PREDICATE_SHARE_SQL = _with(_LISTS, _TRIPLES, _DENY, _DENY_COUNTS) + (
    "SELECT predicate, lines, 100.0 * lines::DOUBLE / (SELECT count(*) FROM dump_lines) AS pct FROM deny_counts"
)

_KEPT_LINES = (
    "kept_lines AS (SELECT d.pos, d.value FROM dump_lines d WHERE NOT EXISTS ("
    "SELECT 1 FROM triples t JOIN deny x ON t.p = x.p WHERE t.pos = d.pos))"
)

KEPT_LINES_SQL = _with(_LISTS, _TRIPLES, _DENY, _KEPT_LINES) + "SELECT pos, value FROM kept_lines"

KEPT_LINES_NUMBERED_SQL = _with(_LISTS, _TRIPLES, _DENY, _KEPT_LINES) + (
    "SELECT row_number() OVER (ORDER BY pos) AS line_no, value FROM kept_lines"
)

EXCLUSION_REPORT_SQL = _with(_LISTS, _TRIPLES, _DENY, _DENY_COUNTS, _KEPT_LINES) + (
    "SELECT predicate, NULL::BIGINT AS lines_in, NULL::BIGINT AS kept, lines AS dropped FROM deny_counts UNION ALL "
    "SELECT NULL, (SELECT count(*) FROM dump_lines), (SELECT count(*) FROM kept_lines), "
    "(SELECT count(*) FROM dump_lines) - (SELECT count(*) FROM kept_lines)"
)

BUILT_TABLE_ROWS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _DATE_PREDICATES, _EVENTS) + (
    "SELECT 'people' AS file, (SELECT count(*) FROM (" + PEOPLE_SQL + ")) AS rows UNION ALL "
    "SELECT 'locations', (SELECT count(*) FROM (" + LOCATIONS_SQL + ")) UNION ALL "
    "SELECT 'events', (SELECT count(*) FROM events_named)"
)

STEP_OUTPUT_ROWS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _DATE_PREDICATES, _EVENTS, _DENY, _KEPT_LINES) + (
    "SELECT 'filtered' AS output, (SELECT count(*) FROM kept_lines) AS rows UNION ALL "
    "SELECT 'names', (SELECT count(*) FROM names) UNION ALL "
    "SELECT 'people', (SELECT count(*) FROM (" + PEOPLE_SQL + ")) UNION ALL "
    "SELECT 'locations', (SELECT count(*) FROM (" + LOCATIONS_SQL + ")) UNION ALL "
    "SELECT 'events_unsorted', (SELECT count(*) FROM events_named) UNION ALL "
    "SELECT 'events', (SELECT count(*) FROM events_named)"
)


def _pass_counts(list_name: str) -> str:
    return (
        "SELECT '" + list_name + "' AS pass, (SELECT count(*) FROM triples t WHERE EXISTS (SELECT 1 FROM clean_lists x "
        f"WHERE x.list_name = '{list_name}' AND starts_with(t.p, x.entry))) AS candidates, "
        "count(*) AS kept, count(*) FILTER (WHERE " + "cut) AS truncated FROM ("
        "SELECT length(" + _normalize(_unescape(_text("o"))) + f") > {MAX_CHARS} AND " + _closed("o") + " AS cut "
        "FROM triples t WHERE EXISTS (SELECT 1 FROM clean_lists x WHERE x.list_name = '" + list_name
        + "' AND starts_with(t.p, x.entry)) AND NOT " + _open("o")
        + " AND NOT (" + _closed("o") + " AND starts_with(" + _suffix("o") + ", '@') AND " + _suffix("o") + " <> '@en'))"
    )


PASS_COUNTS_SQL = _with(_LISTS, _TRIPLES, _NAMES, _DATE_PREDICATES, _EVENTS) + (
    "SELECT 'names' AS pass, (SELECT count(*) FROM title_lines) AS candidates, (SELECT count(*) FROM names) AS kept, "
    "0::BIGINT AS truncated UNION ALL " + _pass_counts("people") + " UNION ALL " + _pass_counts("locations")
    + " UNION ALL SELECT 'events', (SELECT count(*) FROM triples WHERE p IN (SELECT p FROM date_predicates)), "
    "(SELECT count(*) FROM events_t), 0"
)

DANGLING_REFERENCES_SQL = _with(_TRIPLES) + (
    "SELECT entity_id, count(*) AS references FROM (SELECT " + _ns_id("o") + " AS entity_id FROM triples) "
    "WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT " + _ns_id("s") + " FROM triples WHERE "
    + _ns_id("s") + " IS NOT NULL) GROUP BY entity_id"
)

LANGUAGE_TAGS_SQL = _with(_TRIPLES) + (
    "SELECT CASE WHEN starts_with(" + _suffix("o") + ", '@') THEN " + _suffix("o") + "[2:] END AS lang, "
    "count(*) AS literals FROM triples WHERE " + _closed("o") + " GROUP BY 1"
)

TITLE_CONFLICTS_SQL = _with(_TRIPLES, _NAMES) + (
    "SELECT id, arg_min(" + _text("o") + ", pos) AS first_title, count(*) AS titles, "
    "count(DISTINCT " + _text("o") + ") AS distinct_titles FROM title_lines WHERE " + _closed("o")
    + " GROUP BY id HAVING count(DISTINCT " + _text("o") + ") > 1"
)
