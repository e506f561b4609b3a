"""Parse birth files with mixed encodings, delimiters and headers from a single table of lines.

Per-file metadata is aggregated from the lines and joined back to them. Parsing therefore stays in the
JVM and is distributed across all tasks, regardless of the size of any single file.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfield.functions.calendar import STUDY_YEARS, is_study_year
from tallyfield.functions.expressions import (
    array_of,
    case_when,
    aliased_exprs_once,
    literal,
    map_of,
    aliased_exprs,
)
from tallyfield.functions.numbers import parse_integer
from tallyfield.functions.text import (
    remove_quoted_text,
    slugify,
    split_fields,
    trim_whitespace,
)
from tallyfield.ingest.catalog import CODES_PER_PARENT
from tallyfield.operators.joins import lookup_join
from tallyfield.session import materialize

# Delimiters in order of preference.
DELIMITERS = {"comma": ",", "semicolon": ";", "pipe": "|", "tab": "\t"}

# Known header slugs for each field, in order of preference.
FIELD_ALIASES = {
    "year": "ano anio ano_nac anonac year",
    "parent_code": (
        "coddpto cod_dpto cod_dane_dpto dpnac dp_nac departamento cod_dpto_residencia dpres codpdto cod_pdto"
    ),
    "local_code": (
        "codmun cod_mun codmpio cod_mpio cod_dane_mpio cod_dane_mun mpnac mp_nac municipio cod_mun_residencia "
        "mpio_res mpres cod_mpio_residencia"
    ),
    "full_code": "codigo_municipio cod_municipio div_codigo",
    "age": "edad_madre edadmadre edad_mad edad_de_la_madre edadm",
    "visits": "n_consul nconsul num_consultas n_consultas ncpn n_consultas_prenatales n_mero_consultas_prenatales",
    "delivery": "tipo_parto tipoparto t_parto tipo_de_parto",
    "weight": "peso peso_gramos peso_nacer peso_nacimiento",
    "gestation": "t_ges tges tiempo_gestacion tiempo_de_gestacion tiempo_de_gestaci_n semanas_gestacion semgest",
    "zone": "areanac area_nac area area_nacimiento area_residencia",
    "scheme": "seg_social segsocial regimen regimen_seguridad r_gimen_seguridad_social r_gimen_seguridad",
    "ethnicity": "idpertet etnia etnia_madre pertenencia_etnica pertenencia_tnica",
}
NUMBER_FIELDS = ("age", "visits", "weight", "gestation")
TEXT_FIELDS = ("delivery", "zone", "scheme", "ethnicity")

_IS_DATA_FILE = (
    r"NOT startswith(file_name, '.') AND file_name RLIKE r'\.(csv|CSV|txt)\z'"
)
_DIALECT_COLUMNS = (
    "encoding",
    "delimiter",
    *(f"{field}_at" for field in FIELD_ALIASES),
)


def _decoded(raw_bytes: str) -> str:
    return f"IF(encoding = 'utf-8', string({raw_bytes}), decode({raw_bytes}, 'ISO-8859-1'))"


def _raw_line_bytes_sql(lines_df: DataFrame) -> str:
    """Return SQL for a line's raw bytes and terminator, which defaults to LF if there is no ``line_end`` column."""
    return (
        "concat(raw_line, line_end)"
        if "line_end" in lines_df.columns
        else "concat(raw_line, X'0A')"
    )


def _fields(line: str) -> str:
    return split_fields(
        line,
        f"{map_of({name: literal(char) for name, char in DELIMITERS.items()})}[delimiter]",
    )


def _detect_delimiter_sql(header: str) -> str:
    unquoted_text = remove_quoted_text(header)
    return case_when(
        {
            f"contains({unquoted_text}, {literal(char)})": literal(name)
            for name, char in DELIMITERS.items()
        }
    )


def _field_positions_sql(slugs: str) -> str:
    """Return SQL for each field's column index: the last occurrence of its first matching alias, or null if none match."""
    matched_alias = f"get(array_intersect(split(aliases, ' '), {slugs}), 0)"
    last_position = (
        f"int(size({slugs}) - array_position(reverse({slugs}), {matched_alias}))"
    )
    return f"transform({array_of(map(literal, FIELD_ALIASES.values()))}, aliases -> {last_position})"


def _detect_dialects(lines_df: DataFrame, years: range) -> DataFrame:
    """Return each file's size, header line number, encoding, delimiter and field positions."""
    files_df = lines_df.groupBy("file_name").agg(
        *aliased_exprs(
            header_no="min(line_no)",
            n_bytes=f"sum(length({_raw_line_bytes_sql(lines_df)}))",
            n_filled="count_if(length(raw_line) > 0)",
            encoding="IF(bool_and(is_valid_utf8(string(raw_line))), 'utf-8', 'latin-1')",
            header="min_by(raw_line, line_no)",
        )
    )
    filename_year = "int(nullif(regexp_extract(file_name, '20[12][0-9]', 0), ''))"
    headers_df = (
        files_df.select(
            "*",
            *aliased_exprs(
                text=rf"regexp_replace({_decoded('header')}, r'\A\x{{feff}}', '')"
            ),
        )
        .select("*", *aliased_exprs(delimiter=_detect_delimiter_sql("text")))
        .select(
            "*",
            *aliased_exprs(
                slugs=f"transform({_fields('text')}, name -> {slugify('name')})"
            ),
        )
        .select("*", *aliased_exprs(positions=_field_positions_sql("slugs")))
    )
    return headers_df.selectExpr(
        *"file_name header_no n_bytes encoding delimiter".split(),
        "n_filled - int(length(header) > 0) AS n_records",
        f"IF({is_study_year(filename_year, years)}, {filename_year}, NULL) AS name_year",
        *(
            f"positions[{index}] AS {field}_at"
            for index, field in enumerate(FIELD_ALIASES)
        ),
    )


def _split_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join data lines to their file's metadata in ``files_df`` and extract each field as ``<field>_text``."""
    data_lines_df = lookup_join(lines_df, files_df, ["file_name"]).where(
        "line_no > header_no AND length(raw_line) > 0"
    )
    split_df = data_lines_df.select(
        "*", *aliased_exprs(text=_decoded("raw_line"))
    ).select("*", aliased_exprs_once(fields=_fields("text")))
    return split_df.selectExpr(
        "*", *(f"get(fields, {field}_at) AS {field}_text" for field in FIELD_ALIASES)
    )


def describe_files(lines_df: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Return the dialect, ``year`` and ``status`` of each file in ``lines_df`` (file_name, line_no, raw_line).

    The year comes from the file name, falling back to the content if it has exactly one study year. Only files
    with status 'loaded' yield records; the other statuses are 'ignored', 'unreadable' and 'no_year'.
    """
    dialects_df = materialize(_detect_dialects(lines_df, years))
    files_to_scan_df = dialects_df.where(
        "(name_year IS NULL AND year_at IS NOT NULL) OR full_code_at IS NOT NULL"
    )
    values_df = _split_lines(lines_df, files_to_scan_df).select(
        "file_name",
        *aliased_exprs(
            year=parse_integer("year_text"), full_code=parse_integer("full_code_text")
        ),
    )
    study_year = f"IF({is_study_year('year', years)}, year, NULL)"
    content_stats_df = values_df.groupBy("file_name").agg(
        *aliased_exprs(
            only_year=f"IF(min({study_year}) = max({study_year}), int(min({study_year})), NULL)",
            has_full_codes="count(full_code) > 0",
        )
    )
    status_sql = (
        f"CASE WHEN NOT ({_IS_DATA_FILE}) THEN 'ignored' WHEN delimiter IS NULL THEN 'unreadable' "
        "WHEN year IS NULL THEN 'no_year' ELSE 'loaded' END"
    )
    files_df = dialects_df.join(content_stats_df, "file_name", "left").select(
        "*", *aliased_exprs(year="coalesce(name_year, only_year)")
    )
    return files_df.select(
        "file_name",
        "header_no",
        "n_bytes",
        "n_records",
        *_DIALECT_COLUMNS,
        "has_full_codes",
        "year",
        *aliased_exprs(status=status_sql),
    )


def parse_records(lines_df: DataFrame, files_df: DataFrame | None = None) -> DataFrame:
    """Parse the loaded files into one typed row per birth.

    Pass the output of :func:`describe_files` as ``files_df`` to avoid recomputing it. ``unit`` is the full code
    if the file contains any full codes; otherwise it is built from the parent and local codes.
    """
    files_df = describe_files(lines_df) if files_df is None else files_df
    code_fields = ("full_code", "parent_code", "local_code")
    typed_df = _split_lines(lines_df, files_df.where("status = 'loaded'")).select(
        *"file_name line_no year has_full_codes".split(),
        aliased_exprs_once(
            has_parts="parent_code_at IS NOT NULL AND local_code_at IS NOT NULL",
            **{
                name: parse_integer(f"{name}_text")
                for name in (*code_fields, *NUMBER_FIELDS)
            },
            **{
                name: f"nullif(upper({trim_whitespace(f'{name}_text')}), '')"
                for name in TEXT_FIELDS
            },
        ),
    )
    unit_sql = f"""CASE
        WHEN has_full_codes THEN full_code
        WHEN NOT has_parts OR local_code >= {CODES_PER_PARENT} THEN local_code
        ELSE coalesce(parent_code, 0) * {CODES_PER_PARENT} + coalesce(local_code, 0) END"""
    return typed_df.select(
        "file_name",
        "line_no",
        "year",
        *aliased_exprs(unit=unit_sql),
        *NUMBER_FIELDS,
        *TEXT_FIELDS,
    )


def _hash_sorted_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["file_name"].to_pylist(), batch["content"])
    )
    for file_name, file_chunks in groupby(chunks, key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, content in file_chunks:
            digest.update(content.as_buffer())
        yield pa.record_batch(
            {"file_name": [file_name], "sha256": [digest.hexdigest()]}
        )


def compute_file_checksums(lines_df: DataFrame) -> DataFrame:
    """Compute each file's ``sha256`` over its lines in order, including line terminators.

    Lines are concatenated in parallel into chunks of at most 1,024. Partial SHA-256 digests cannot be merged,
    so each file's chunks are then streamed through a single task without loading the whole file into memory.
    """
    sorted_lines_sql = f"sort_array(collect_list(struct(line_no, string({_raw_line_bytes_sql(lines_df)}) AS line)))"
    chunks_df = lines_df.groupBy(
        "file_name", *aliased_exprs(chunk="shiftright(line_no, 10)")
    ).agg(*aliased_exprs(content=f"binary(array_join({sorted_lines_sql}.line, ''))"))
    sorted_df = chunks_df.repartition("file_name").sortWithinPartitions(
        "file_name", "chunk"
    )
    return sorted_df.mapInArrow(_hash_sorted_chunks, "file_name STRING, sha256 STRING")


def detected_fields_sql() -> str:
    """Return SQL that lists the fields detected in a file, for use on the output of :func:`describe_files`."""
    field_names = array_of(
        f"IF({field}_at IS NULL, NULL, {literal(field)})" for field in FIELD_ALIASES
    )
    return f"array_compact({field_names})"


def build_file_inventory(lines_df: DataFrame) -> DataFrame:
    """List every staged file with its size, checksum, encoding, delimiter, record count, year and status."""
    columns = (
        "file_name n_bytes sha256 encoding delimiter n_records year status".split()
    )
    return (
        describe_files(lines_df)
        .join(compute_file_checksums(lines_df), "file_name")
        .select(*columns)
    )
