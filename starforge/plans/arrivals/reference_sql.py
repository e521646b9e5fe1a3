"""DuckDB SQL stating what the arrivals queries return, used to check them.

Each constant is one query over views named after the tables
(``arrival_records``, ``city_census``, ``label_lines``).  The label file is
parsed here independently, with DuckDB's own regular expressions and window
functions, so the comparison also checks the Spark label parser.  NaN is
tested through its text form: DuckDB can fold ``isnan`` on a Parquet column
to false from the column statistics.
"""

_LABELS = r"""
labels AS (
    WITH texts AS (
        SELECT file_name,
               regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '(?s)/\*.*?\*/', ' ', 'g') AS text
        FROM label_lines GROUP BY file_name
    ),
    tok AS (
        SELECT file_name,
               regexp_extract_all(text, '(?i)\b(value)\s+(\$?[A-Za-z_][A-Za-z0-9_]*)|(''(?:[^'']|'''')*''|[-+]?\d+(?:\.\d+)?)[ \t]*=[ \t]*''((?:[^'']|'''')*)''|(;)', 1) AS kw,
               regexp_extract_all(text, '(?i)\b(value)\s+(\$?[A-Za-z_][A-Za-z0-9_]*)|(''(?:[^'']|'''')*''|[-+]?\d+(?:\.\d+)?)[ \t]*=[ \t]*''((?:[^'']|'''')*)''|(;)', 2) AS name,
               regexp_extract_all(text, '(?i)\b(value)\s+(\$?[A-Za-z_][A-Za-z0-9_]*)|(''(?:[^'']|'''')*''|[-+]?\d+(?:\.\d+)?)[ \t]*=[ \t]*''((?:[^'']|'''')*)''|(;)', 3) AS code,
               regexp_extract_all(text, '(?i)\b(value)\s+(\$?[A-Za-z_][A-Za-z0-9_]*)|(''(?:[^'']|'''')*''|[-+]?\d+(?:\.\d+)?)[ \t]*=[ \t]*''((?:[^'']|'''')*)''|(;)', 4) AS label,
               regexp_extract_all(text, '(?i)\b(value)\s+(\$?[A-Za-z_][A-Za-z0-9_]*)|(''(?:[^'']|'''')*''|[-+]?\d+(?:\.\d+)?)[ \t]*=[ \t]*''((?:[^'']|'''')*)''|(;)', 5) AS term
        FROM texts
    ),
    flat AS (
        SELECT file_name, i AS pos, kw[i] AS kw, name[i] AS name, code[i] AS code,
               label[i] AS label, term[i] AS term
        FROM tok, range(1, len(kw) + 1) r(i)
    ),
    scoped AS (
        SELECT *,
               sum(CASE WHEN kw <> '' THEN 1 ELSE 0 END) OVER w AS block_no,
               last_value(CASE WHEN kw <> '' THEN name END IGNORE NULLS) OVER w AS format,
               max(CASE WHEN kw <> '' THEN pos END) OVER w AS opened,
               max(CASE WHEN term <> '' THEN pos END) OVER w AS closed
        FROM flat
        WINDOW w AS (PARTITION BY file_name ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ),
    entries AS (
        SELECT file_name, format,
               CAST(row_number() OVER (PARTITION BY file_name, block_no ORDER BY pos) - 1 AS INTEGER) AS position,
               CASE WHEN starts_with(code, '''') THEN replace(code[2:-2], '''''', '''') ELSE code END AS code,
               trim(replace(label, '''''', '''')) AS label
        FROM scoped
        WHERE code <> '' AND opened IS NOT NULL AND opened > coalesce(closed, -1)
    )
    SELECT *, NOT (starts_with(label, 'INVALID:') OR starts_with(label, 'Collapsed')
                   OR starts_with(label, 'No Country Code') OR starts_with(label, 'No PORT Code')
                   OR (format = '$i94prtl' AND code IN ('XXX', '888', 'UNK'))) AS is_valid
    FROM entries
),
countries AS (
    SELECT DISTINCT ON (TRY_CAST(code AS DOUBLE)) TRY_CAST(code AS DOUBLE) AS code_num, label
    FROM labels
    WHERE format = 'i94cntyl' AND is_valid AND TRY_CAST(code AS DOUBLE) IS NOT NULL
    ORDER BY TRY_CAST(code AS DOUBLE), position
),
ports AS (
    SELECT position, code, label,
           CASE WHEN contains(label, ',') THEN string_split(trim(string_split(label, ',')[-1]), ' ')[1] END AS state
    FROM labels WHERE format = '$i94prtl' AND is_valid
)"""

_DECODED = r"""
        CASE WHEN arrdate IS NULL OR (CAST(arrdate AS VARCHAR) = 'nan') THEN NULL
             ELSE DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
        CASE WHEN depdate IS NULL OR (CAST(depdate AS VARCHAR) = 'nan') THEN NULL
             ELSE DATE '1960-01-01' + TRY_CAST(floor(depdate) AS INTEGER) END AS departure_date,
        CASE WHEN i94mode = 1 THEN 'Air' WHEN i94mode = 2 THEN 'Sea' WHEN i94mode = 3 THEN 'Land'
             ELSE 'Not reported' END AS port_type,
        CASE WHEN i94visa = 1 THEN 'Business' WHEN i94visa = 2 THEN 'Pleasure'
             WHEN i94visa = 3 THEN 'Student' ELSE 'Unknown' END AS visitor_type"""

_CLEAN = _LABELS + r""",
clean AS (
    SELECT row_number() OVER (ORDER BY immigration_id, source_file) AS immigrant_id, *
    FROM (
        SELECT CAST(trunc(a.cicid) AS BIGINT) AS immigration_id,
               CAST(trunc(a.i94yr) AS BIGINT) AS immigration_year,
               CAST(trunc(a.i94mon) AS BIGINT) AS immigration_month,
               coalesce(c.label, 'Other') AS origin_country,
               coalesce(p.code, 'Other') AS arrival_port,""" + _DECODED + r""",
               coalesce(a.i94addr, 'Unknown') AS state_of_residence,
               CASE WHEN a.i94bir IS NULL OR (CAST(a.i94bir AS VARCHAR) = 'nan') THEN -1
                    ELSE TRY_CAST(floor(a.i94bir) AS BIGINT) END AS immigrant_age,
               coalesce(a.airline, 'Unknown') AS airline_code,
               coalesce(a.fltno, 'Unknown') AS airline_flight_number,
               coalesce(a.visatype, 'Unknown') AS visa_type,
               coalesce(a.gender, 'X') AS gender,
               a.source_file
        FROM arrival_records a
        LEFT JOIN countries c ON a.i94res = c.code_num AND NOT (CAST(a.i94res AS VARCHAR) = 'nan')
        LEFT JOIN (SELECT DISTINCT code FROM ports) p ON a.i94port = p.code
        WHERE a.i94mode = 1
    )
)"""

_MATCH = r""",
cities AS (SELECT DISTINCT city, state_code FROM city_census),
matched AS (
    SELECT c.city, c.state_code, min({'p': p.position, 'c': p.code}).c AS port
    FROM cities c JOIN ports p
      ON p.state = c.state_code
     AND length(regexp_replace(c.city, '\s+', '', 'g')) > 0
     AND contains(lower(regexp_replace(p.label, '\s+', '', 'g')),
                  lower(regexp_replace(c.city, '\s+', '', 'g')))
    GROUP BY c.city, c.state_code
),
city_ports AS (
    SELECT c.city, c.state_code AS state, m.port
    FROM cities c LEFT JOIN matched m ON c.city = m.city AND c.state_code = m.state_code
),
demo AS (
    SELECT DISTINCT d.city, d.state_code AS state,
           TRY_CAST(trim(d.male_population) AS BIGINT) AS male_population,
           TRY_CAST(trim(d.female_population) AS BIGINT) AS female_population,
           TRY_CAST(trim(d.total_population) AS BIGINT) AS total_population,
           TRY_CAST(trim(d.foreign_born) AS BIGINT) AS foreign_born,
           d.race, TRY_CAST(trim(d.race_count) AS BIGINT) AS n_persons, cp.port
    FROM city_census d LEFT JOIN city_ports cp ON d.city = cp.city AND d.state_code = cp.state
),
dest AS (
    SELECT * FROM demo WHERE port IS NOT NULL AND port IN (SELECT arrival_port FROM clean)
)"""

LABEL_CATALOG_SQL = "WITH " + _LABELS.strip() + "\nSELECT file_name, format, position, code, label, is_valid FROM labels"

COUNTRY_DECODE_SQL = "WITH " + _LABELS.strip() + r"""
SELECT a.source_file, CAST(trunc(a.cicid) AS BIGINT) AS immigration_id,
       coalesce(c.label, 'Other') AS origin_country
FROM arrival_records a LEFT JOIN countries c ON a.i94res = c.code_num AND NOT (CAST(a.i94res AS VARCHAR) = 'nan')"""

PORT_VALIDATE_SQL = "WITH " + _LABELS.strip() + r"""
SELECT a.source_file, CAST(trunc(a.cicid) AS BIGINT) AS immigration_id,
       coalesce(p.code, 'Other') AS arrival_port
FROM arrival_records a LEFT JOIN (SELECT DISTINCT code FROM ports) p ON a.i94port = p.code"""

ARRIVAL_CODE_DECODE_SQL = r"""
SELECT source_file, CAST(trunc(cicid) AS BIGINT) AS immigration_id,""" + _DECODED + r"""
FROM arrival_records"""

#: Columns of the arrival records, in table order.
ARRIVAL_COLUMNS = [
    ("cicid", True), ("i94yr", True), ("i94mon", True), ("i94cit", True), ("i94res", True),
    ("i94port", False), ("arrdate", True), ("i94mode", True), ("i94addr", False),
    ("depdate", True), ("i94bir", True), ("i94visa", True), ("count", True),
    ("dtadfile", False), ("visapost", False), ("occup", False), ("entdepa", False),
    ("entdepd", False), ("entdepu", False), ("matflag", False), ("biryear", True),
    ("dtaddto", False), ("gender", False), ("insnum", False), ("airline", False),
    ("admnum", True), ("fltno", False), ("visatype", False), ("source_file", False),
]

ARRIVAL_EXTRACT_READ_SQL = "SELECT " + ", ".join(
    f"CASE WHEN (CAST(\"{c}\" AS VARCHAR) = 'nan') THEN NULL ELSE \"{c}\" END AS \"{c}\"" if numeric else f"\"{c}\""
    for c, numeric in ARRIVAL_COLUMNS) + " FROM arrival_records"

ARRIVAL_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE (CAST(\"{c}\" AS VARCHAR) = 'nan')) AS nan_count" if numeric else "CAST(0 AS BIGINT) AS nan_count")
    + " FROM arrival_records"
    for c, numeric in ARRIVAL_COLUMNS)

CLEAN_ARRIVALS_SQL = "WITH " + _CLEAN.strip() + r"""
SELECT immigrant_id, immigration_id, immigration_year, immigration_month, origin_country,
       arrival_port, arrival_date, departure_date, port_type, state_of_residence, immigrant_age,
       visitor_type, airline_code, airline_flight_number, visa_type, gender, source_file
FROM clean"""

IMMIGRANT_SQL = "WITH " + _CLEAN.strip() + r"""
SELECT immigrant_id, arrival_port AS port, state_of_residence AS state, arrival_date FROM clean"""

IMMIGRANT_STATS_SQL = "WITH " + _CLEAN.strip() + r"""
SELECT immigrant_id, immigration_id, gender, immigrant_age AS age, origin_country, visa_type,
       visitor_type FROM clean"""

ARRIVAL_INFO_SQL = "WITH " + _CLEAN.strip() + r"""
SELECT immigrant_id, arrival_port AS port, port_type, airline_code, airline_flight_number FROM clean"""

ARRIVAL_DATES_SQL = "WITH " + _CLEAN.strip() + r"""
SELECT DISTINCT arrival_date, immigration_year, immigration_month FROM clean
WHERE arrival_date IS NOT NULL"""

ARRIVALS_BY_DESTINATION_AGE_VISITOR_SQL = "WITH " + _CLEAN.strip() + r"""
SELECT state_of_residence, immigrant_age, visitor_type, count(*) AS arrivals
FROM clean GROUP BY ALL"""

ARRIVALS_BY_PORT_MONTH_SQL = "WITH " + _CLEAN.strip() + r"""
SELECT arrival_port, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month,
       count(*) AS arrivals, count(DISTINCT origin_country) AS countries
FROM clean WHERE arrival_date IS NOT NULL GROUP BY ALL"""

CITY_PORT_MATCH_SQL = "WITH " + _LABELS.strip() + _MATCH.split(",\ndemo AS")[0] + r"""
SELECT city, state, port FROM city_ports"""

CLEAN_DEMOGRAPHICS_SQL = "WITH " + _CLEAN.strip() + _MATCH + r"""
SELECT city, state, male_population, female_population, total_population, foreign_born, race,
       n_persons, port FROM demo"""

CITY_POPULATION_SQL = "WITH " + _CLEAN.strip() + _MATCH + r"""
SELECT DISTINCT city, port, state, male_population, female_population, total_population,
       foreign_born FROM dest"""

CITY_DEMOGRAPHICS_SQL = "WITH " + _CLEAN.strip() + _MATCH + r"""
SELECT DISTINCT city, port, state, race, n_persons FROM dest"""

CITY_MAKEUP_BY_VISITOR_TYPE_SQL = "WITH " + _CLEAN.strip() + _MATCH + r""",
cd AS (SELECT DISTINCT city, port, state, race, n_persons FROM dest)
SELECT cd.city, cd.state, cd.port, cd.race, cd.n_persons, c.visitor_type, count(*) AS arrivals
FROM cd JOIN clean c ON c.arrival_port = cd.port
GROUP BY cd.city, cd.state, cd.port, cd.race, cd.n_persons, c.visitor_type"""

STAY_LENGTH_BY_ORIGIN_SQL = "WITH " + _CLEAN.strip() + r"""
SELECT origin_country, visitor_type, count(*) AS arrivals,
       count(*) FILTER (WHERE departure_date >= arrival_date) AS stays,
       CAST(median(departure_date - arrival_date) FILTER (WHERE departure_date >= arrival_date) AS DOUBLE)
       AS median_days
FROM clean GROUP BY origin_country, visitor_type"""

MONTHLY_ARRIVALS_REFRESH_SQL = r"""WITH latest AS (
    SELECT * FROM arrival_records
    QUALIFY row_number() OVER (PARTITION BY CAST(trunc(cicid) AS BIGINT) ORDER BY source_file DESC) = 1
), """ + _CLEAN.strip().replace("FROM arrival_records a", "FROM latest a") + r"""
SELECT * EXCLUDE (immigrant_id) FROM clean"""

OVERSTAYS_BY_ORIGIN_SQL = MONTHLY_ARRIVALS_REFRESH_SQL.rsplit("SELECT *", 1)[0].rstrip() + r""",
stays AS (
    SELECT c.*, CASE WHEN regexp_full_match(l.dtaddto, '[0-9]{8}')
                     THEN CAST(try_strptime(l.dtaddto, '%m%d%Y') AS DATE) END AS leave_by
    FROM clean c JOIN latest l ON c.immigration_id = CAST(trunc(l.cicid) AS BIGINT)
)
SELECT origin_country, visitor_type, count(*) AS arrivals, count(leave_by) AS limited,
       count(*) FILTER (WHERE departure_date > leave_by) AS left_late,
       count(*) FILTER (WHERE departure_date IS NULL AND leave_by < DATE '2016-12-31') AS overdue
FROM stays GROUP BY origin_country, visitor_type"""

MAKEUP_VISITOR_CORRELATION_SQL = "WITH " + _CLEAN.strip() + _MATCH + r""",
port_totals AS (SELECT arrival_port AS port, count(*) AS n FROM clean GROUP BY ALL),
per_type AS (SELECT arrival_port AS port, visitor_type, count(*) AS n FROM clean GROUP BY ALL),
shares AS (
    SELECT d.race, t.visitor_type, d.n_persons / CAST(d.total_population AS DOUBLE) AS a,
           coalesce(v.n, 0) / CAST(p.n AS DOUBLE) AS b
    FROM demo d JOIN port_totals p ON d.port = p.port CROSS JOIN (SELECT DISTINCT visitor_type FROM clean) t
    LEFT JOIN per_type v ON v.port = d.port AND v.visitor_type = t.visitor_type
    WHERE d.n_persons IS NOT NULL AND d.total_population > 0
)
SELECT race, visitor_type, count(*) AS cities,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 6) END AS correlation
FROM shares GROUP BY race, visitor_type"""

#: Query name -> SQL.
QUERIES = {
    "label_catalog_build": LABEL_CATALOG_SQL,
    "country_decode": COUNTRY_DECODE_SQL,
    "port_validate": PORT_VALIDATE_SQL,
    "arrival_code_decode": ARRIVAL_CODE_DECODE_SQL,
    "arrival_extract_read": ARRIVAL_EXTRACT_READ_SQL,
    "arrival_null_profile": ARRIVAL_NULL_PROFILE_SQL,
    "clean_arrivals": CLEAN_ARRIVALS_SQL,
    "immigrant": IMMIGRANT_SQL,
    "immigrant_stats": IMMIGRANT_STATS_SQL,
    "arrival_info": ARRIVAL_INFO_SQL,
    "arrival_dates": ARRIVAL_DATES_SQL,
    "arrivals_by_destination_age_visitor": ARRIVALS_BY_DESTINATION_AGE_VISITOR_SQL,
    "arrivals_by_port_month": ARRIVALS_BY_PORT_MONTH_SQL,
    "stay_length_by_origin": STAY_LENGTH_BY_ORIGIN_SQL,
    "monthly_arrivals_refresh": MONTHLY_ARRIVALS_REFRESH_SQL,
    "overstays_by_origin": OVERSTAYS_BY_ORIGIN_SQL,
    "makeup_visitor_correlation": MAKEUP_VISITOR_CORRELATION_SQL,
    "city_port_match": CITY_PORT_MATCH_SQL,
    "clean_demographics": CLEAN_DEMOGRAPHICS_SQL,
    "city_population": CITY_POPULATION_SQL,
    "city_demographics": CITY_DEMOGRAPHICS_SQL,
    "city_makeup_by_visitor_type": CITY_MAKEUP_BY_VISITOR_TYPE_SQL,
    "arrivals_json_handoff": CLEAN_ARRIVALS_SQL,
    "arrivals_star_load": IMMIGRANT_SQL,
}
