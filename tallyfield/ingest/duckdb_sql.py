"""DuckDB reference queries that compute the expected output of the ingest jobs for tests."""

from tallyfield.functions.duckdb_sql import (
    parse_decimal,
    expand_template,
    normalize_name,
    divide_half_even,
    trim_whitespace,
    with_ctes,
    whole,
)
from tallyfield.ingest.birth_files import FIELD_ALIASES
from tallyfield.ingest.census import POVERTY_CELL_POSITIONS

TYPED_REPORTS = f"""
SELECT {whole("cod_eve")} AS event_code, nombre_evento AS event_name, {whole("semana")} AS week,
       {whole("ano")} AS year, {whole("cod_dpto_o")} AS parent, {whole("cod_mun_o")} AS unit,
       departamento_ocurrencia AS parent_name, municipio_ocurrencia AS unit_name, {whole("conteo")} AS cases
FROM case_reports"""

TYPED_CASES = f"SELECT * FROM ({TYPED_REPORTS}) WHERE event_code = 549 AND year >= 2016"

TYPED_DEATHS = (
    f"SELECT * FROM ({TYPED_REPORTS}) WHERE event_code = 550 AND year >= 2016"
)

INGEST_AREA_CATALOG = f"""
SELECT unit, parent, printf('%05d', unit) AS unit_code, printf('%02d', parent) AS parent_code,
       nom_mpio AS unit_name, dpto AS parent_name, tipo_municipio AS unit_type,
       {parse_decimal("replace(longitud, ',', '.')")} AS longitude, {parse_decimal("replace(latitud, ',', '.')")} AS latitude
FROM (SELECT *, {whole("cod_mpio")} AS unit, {whole("cod_dpto")} AS parent FROM areas)
WHERE unit IS NOT NULL AND parent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY cod_mpio) = 1"""

_QUALIFY_LATEST_PER_UNIT = "QUALIFY row_number() OVER (PARTITION BY unit ORDER BY workbook DESC, row_no DESC) = 1"

INGEST_POVERTY_SHEET = f"""
SELECT * EXCLUDE (workbook, row_no) FROM (
    SELECT workbook, row_no, {whole("cells[1]")} * 1000 + {whole("cells[3]")} AS unit, {whole("cells[1]")} AS parent,
           {trim_whitespace("cells[2]")} AS parent_name, {trim_whitespace("cells[4]")} AS unit_name,
           {", ".join(f"{parse_decimal(f'cells[{position + 1}]')} AS {name}" for name, position in POVERTY_CELL_POSITIONS.items())}
    FROM census_cells WHERE sheet = 'nbi' AND row_no >= 10)
WHERE unit IS NOT NULL AND poverty_total IS NOT NULL {_QUALIFY_LATEST_PER_UNIT}"""

INGEST_POPULATION_SHEET = f"""
SELECT unit, floor(unit / 1000)::BIGINT AS parent, {trim_whitespace("cells[2]")} AS parent_name,
       {trim_whitespace("cells[3]")} AS unit_name, population, population_urban, population_rural,
       CASE WHEN population > 0 THEN {divide_half_even("100 * population_rural", "population", 3)} END AS pct_rural,
       CASE WHEN population > 0 THEN {divide_half_even("100 * population_urban", "population", 3)} END AS pct_urban,
       {parse_decimal("cells[7]")} AS omission, {parse_decimal("cells[8]")} AS omission_urban,
       {parse_decimal("cells[9]")} AS omission_rural
FROM (SELECT *, {whole("cells[1]")} AS unit, {whole("cells[4]")} AS population,
             {whole("cells[5]")} AS population_urban, {whole("cells[6]")} AS population_rural
      FROM census_cells WHERE sheet = 'poblacion' AND row_no >= 9)
WHERE unit IS NOT NULL AND population IS NOT NULL {_QUALIFY_LATEST_PER_UNIT}"""

INGEST_ENROLMENT = f"""
WITH typed AS (
    SELECT {whole("codmunicipio")} AS unit, {trim_whitespace("idregimen")} AS scheme, {whole("ano")} AS year,
           {whole("mes")} AS month, coalesce({whole("numpersonas")}, 0) AS persons FROM enrolment),
newest AS (
    SELECT * FROM typed WHERE unit IS NOT NULL AND scheme IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unit, scheme ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, persons DESC) = 1),
units AS (
    SELECT unit, sum(if(scheme = 'C', persons, 0))::BIGINT AS n_contributory,
           sum(if(scheme = 'S', persons, 0))::BIGINT AS n_subsidised,
           sum(if(scheme = 'E', persons, 0))::BIGINT AS n_exception,
           sum(if(scheme = 'I', persons, 0))::BIGINT AS n_indigenous,
           sum(if(scheme IN ('C', 'S', 'E', 'I'), persons, 0))::BIGINT AS enrolled
    FROM newest GROUP BY unit)
SELECT *, {expand_template(divide_half_even("100 * n_@", "enrolled", 3) + " AS pct_@", "subsidised contributory exception")}
FROM units"""

_DISTRICT_CASE_TEMPLATE = """
CASE WHEN @ IN ('ZARANDUA D C', 'ZARANDUA') THEN 20001 WHEN @ = 'PUERTO ILVANO' THEN 94001 END AS @_district"""

RESOLVE_AREA_NAMES = with_ctes(
    f"""
WITH spellings AS (
    SELECT unit_name, parent_name, count(*) AS n_rows, {normalize_name("unit_name")} AS unit_folded,
           {normalize_name("parent_name")} AS parent_folded
    FROM (SELECT muni_nombre AS unit_name, depa_nombre AS parent_name FROM facilities
          UNION ALL SELECT municipio, departamento FROM capacity)
    GROUP BY unit_name, parent_name),
known AS (
    SELECT {normalize_name("unit_name")} AS unit_folded, {normalize_name("parent_name")} AS parent_folded, min(unit) AS listed
    FROM area_catalog WHERE unit % 1000 <> 0 GROUP BY ALL),
tried AS (
    SELECT *, {expand_template(_DISTRICT_CASE_TEMPLATE, "parent_folded unit_folded")},
           CASE WHEN unit_folded = 'TORVE' AND parent_folded = 'QUELMARA' THEN 20004 END AS short_name
    FROM spellings LEFT JOIN known USING (unit_folded, parent_folded))
SELECT unit_name, parent_name, n_rows, unit_folded, parent_folded,
       coalesce(listed, parent_folded_district, unit_folded_district, short_name) AS unit,
       CASE WHEN listed IS NOT NULL THEN 'catalog' WHEN parent_folded_district IS NOT NULL THEN 'parent_override'
            WHEN unit_folded_district IS NOT NULL THEN 'unit_override' WHEN short_name IS NOT NULL THEN 'alias'
            ELSE 'unmatched' END AS method
FROM tried""",
    area_catalog=INGEST_AREA_CATALOG,
)

INGEST_FACILITIES = with_ctes(
    f"""
SELECT unit, count(*) AS facilities,
       {expand_template("count(*) FILTER (level = @) AS facilities_level@", "1 2 3")},
       count(*) FILTER (ese = 'SI') AS facilities_state,
       count(*) FILTER (naju_nombre = 'Pública') AS facilities_public,
       count(*) FILTER (naju_nombre = 'Privada') AS facilities_private,
       (facilities_level3 > 0)::INT AS has_level3, (facilities_level2 + facilities_level3 > 0)::INT AS has_level2_or_3
FROM (SELECT *, {whole("nivel")} AS level FROM facilities)
JOIN places ON muni_nombre IS NOT DISTINCT FROM unit_name AND depa_nombre IS NOT DISTINCT FROM parent_name
WHERE clpr_codigo = '1' AND habilitado = 'SI' AND unit IS NOT NULL GROUP BY unit""",
    places=RESOLVE_AREA_NAMES,
)

_CAPACITY_PATTERNS = {
    "delivery_beds": "CAMAS/ATENCION DEL PARTO",
    "adult_icu_beds": "CAMAS/CUIDADO INTENSIVO ADULTO.*",
    "neonatal_icu_beds": "CAMAS/CUIDADO INTENSIVO NEONATAL.*",
    "child_icu_beds": "CAMAS/CUIDADO INTENSIVO PEDIATRICO.*",
    "neonatal_intermediate_beds": "CAMAS/.*INTERMEDIO NEONATAL.*",
    "delivery_rooms": "SALAS/PARTOS",
    "surgery_rooms": "SALAS/(QUIROFANO|SALA DE CIRUGIA)",
    "procedure_rooms": "SALAS/PROCEDIMIENTOS",
    "ambulances": "AMBULANCIAS/MEDICALIZADA",
}
_CAPACITY_SUMS = ", ".join(
    f"sum(if(regexp_full_match(item, '{pattern}'), quantity, 0))::BIGINT AS {name}"
    for name, pattern in _CAPACITY_PATTERNS.items()
)

INGEST_CAPACITY = with_ctes(
    f"""
SELECT unit, {_CAPACITY_SUMS},
       {expand_template("(@ > 0)::INT AS has_@", "delivery_beds adult_icu_beds neonatal_icu_beds delivery_rooms surgery_rooms")},
       has_delivery_beds + has_adult_icu_beds + has_surgery_rooms AS capacity_score
FROM (SELECT *, {normalize_name("nom_grupo_capacidad")} || '/' || {normalize_name("nom_descripcion_capacidad")} AS item,
             coalesce({whole("num_cantidad_capacidad_instalada")}, 0) AS quantity FROM capacity)
JOIN places ON municipio IS NOT DISTINCT FROM unit_name AND departamento IS NOT DISTINCT FROM parent_name
WHERE unit IS NOT NULL GROUP BY unit""",
    places=RESOLVE_AREA_NAMES,
)


def _birth_field_sql(name: str) -> str:
    positions_sql = expand_template(
        "list_position(list_reverse(slugs), '@')", FIELD_ALIASES[name]
    )
    return f"len(slugs) + 1 - coalesce({positions_sql}) AS {name}_at, fields[{name}_at] AS {name}_text"


SPLIT_BIRTH_LINES = f"""
WITH marked AS (
    SELECT *, bool_and(try(decode(raw_line)) IS NOT NULL) OVER whole_file AS is_utf8,
           line_no = min(line_no) OVER whole_file AS is_header
    FROM birth_lines WINDOW whole_file AS (PARTITION BY file_name)),
decoded AS (
    SELECT *, if(is_utf8, try(decode(raw_line)), array_to_string(
        [chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(raw_line), '..')], '')) AS line FROM marked),
dialects AS (
    SELECT file_name, [mark FOR mark IN [',', ';', '|', chr(9)]
                       IF contains(regexp_replace(line, '"[^"]*"?', '', 'g'), mark)][1] AS separator
    FROM decoded WHERE is_header),
divided AS (
    SELECT *, [if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"'), field)
               FOR field IN regexp_extract_all(separator || ltrim(line, if(is_header, chr(65279), '')),
                   '[' || separator || ']((?:"[^"]*"?)*[^' || separator || ']*)', 1)] AS fields
    FROM decoded JOIN dialects USING (file_name)),
headers AS (
    SELECT file_name, [trim(regexp_replace(translate(lower(field), 'áéíóúñ', 'aeioun'), '[^a-z0-9]+', '_', 'g'), '_')
                       FOR field IN fields] AS slugs
    FROM divided WHERE is_header)
SELECT *, NOT is_header AND octet_length(raw_line) > 0 AS is_record, {", ".join(map(_birth_field_sql, FIELD_ALIASES))}
FROM divided JOIN headers USING (file_name)"""

BIRTH_FILE_INVENTORY = with_ctes(
    f"""
SELECT *, CASE WHEN file_name LIKE '.%' OR right(file_name, 4) NOT IN ('.csv', '.CSV', '.txt') THEN 'ignored'
               WHEN delimiter IS NULL THEN 'unreadable' WHEN year IS NULL THEN 'no_year' ELSE 'loaded' END AS status
FROM (
    SELECT file_name, sum(octet_length(raw_line) + 1)::BIGINT AS n_bytes,
           sha256(unhex(string_agg(hex(raw_line) || '0A', '' ORDER BY line_no))) AS sha256,
           if(is_utf8, 'utf-8', 'latin-1') AS encoding,
           ['comma', 'semicolon', 'pipe', 'tab'][instr(',;|' || chr(9), separator)] AS delimiter,
           count(*) FILTER (is_record) AS n_records,
           coalesce(min(in_name) FILTER (in_name BETWEEN 2016 AND 2022),
                    if(count(DISTINCT in_line) FILTER (in_line BETWEEN 2016 AND 2022) = 1,
                       min(in_line) FILTER (in_line BETWEEN 2016 AND 2022), NULL))::INT AS year
    FROM (SELECT *, try_cast(regexp_extract(file_name, '20[12][0-9]') AS INT) AS in_name,
                 if(is_record, {whole("year_text")}, NULL) AS in_line FROM split_lines)
    GROUP BY file_name, is_utf8, separator)""",
    split_lines=SPLIT_BIRTH_LINES,
)

BIRTH_RECORDS = with_ctes(
    f"""
SELECT file_name, line_no, year,
       CASE WHEN count(full_code) OVER (PARTITION BY file_name) > 0 THEN full_code
            WHEN parent_code_at IS NULL OR local_code_at IS NULL OR local_code >= 1000 THEN local_code
            ELSE coalesce(parent_code, 0) * 1000 + coalesce(local_code, 0) END AS unit,
       {expand_template(whole("@_text") + " AS @", "age visits weight gestation")},
       {expand_template(f"nullif(upper({trim_whitespace('@_text')}), '') AS @", "delivery zone scheme ethnicity")}
FROM (SELECT *, {expand_template(whole("@_text") + " AS @", "full_code parent_code local_code")} FROM lines WHERE is_record)
JOIN inventory USING (file_name) WHERE status = 'loaded'""",
    lines=SPLIT_BIRTH_LINES,
    inventory=BIRTH_FILE_INVENTORY,
)

INGEST_BIRTHS = with_ctes(
    f"""
SELECT unit, year, count(*) AS births, count(*) FILTER (age < 15) AS births_under15,
       count(*) FILTER (age BETWEEN 15 AND 19) AS births_15_to_19, count(*) FILTER (age >= 35) AS births_from35,
       count(*) FILTER (visits >= 4) AS births_four_visits,
       count(*) FILTER (delivery IN ('2', 'C', 'CESAREA', 'CESÁREA')) AS births_caesarean,
       count(*) FILTER (zone IN ('3', 'RURAL DISPERSO', 'RURAL_DISPERSO', 'RURAL DISPERSA')) AS births_rural,
       count(*) FILTER (scheme IN ('2', 'SUBSIDIADO', 'SUB')) AS births_subsidised,
       count(*) FILTER (ethnicity IN ('1', 'INDIGENA', 'INDÍGENA')) AS births_indigenous,
       count(*) FILTER (ethnicity IN ('2', '3', '4', '5', 'NEGRO', 'AFRO', 'PALENQUERO', 'RAIZAL', 'MULATO'))
           AS births_afro,
       count(*) FILTER (weight BETWEEN 1 AND 2499) AS births_low_weight,
       count(*) FILTER (gestation BETWEEN 1 AND 36) AS births_preterm,
       {expand_template(divide_half_even("sum(@)", "count(@)", 2) + " AS mean_@", "age visits")}
FROM parsed WHERE unit IS NOT NULL GROUP BY unit, year""",
    parsed=BIRTH_RECORDS,
)
