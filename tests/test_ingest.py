import hashlib
from collections import Counter

import pytest

from tallyfield.ingest import queries
from tallyfield.ingest.births import STAGING_FOLDER
from tallyfield.ingest.catalog import area_catalog, store_catalog
from tallyfield.ingest.census import extract_population_counts, write_poverty
from tallyfield.ingest.enrolment import store_enrolment
from tallyfield.ingest.feed import (
    DEATH_EVENT_CODE,
    PAGES_FOLDER,
    summarize_deaths,
    store_feed,
)
from tallyfield.ingest.places import resolve_places
from tallyfield.ingest.providers import aggregate_capacity, write_facilities
from tallyfield.sources.documents import read_manifest
from tallyfield.sources.tables import EmptySourceError, create_local_df
from tests.support import collect_by_key, make_raw_table

# Staged files covering CSV dialect and encoding edge cases. The birth records are synthetic.
BIRTH_FILES = {
    "a_2016.csv": (
        b"ano,cod_dpto,cod_mpio,edad_madre,peso,peso\n2016,5,1,14,1,2400\n\n2016,,7,x\n2016,5,5001,35,1,0,9\n"
    ),
    "b_2016.txt": 'DPNAC;MPNAC;"Nota, libre";Tipo de Parto\n5;1;"a;""b""";\tcesárea \n5;1;"open;2\n'.encode(
        "latin-1"
    ),
    "unnamed.CSV": '\N{ZERO WIDTH NO-BREAK SPACE}"Código Municipio"|anio|codmun\n8001|2019|3\n|2030|4\n'.encode(),
    "_local_2024.csv": b"year\tmunicipio\tcod_municipio\n2021\t12\tN/D\n",
    "mixed.csv": b"ano,codmun\r\n2016,1\r\n2017,1",
    "prose_2018.txt": b'just "a, b" words\n',
    "old_2018.bak": b"ano,codmun\n2018,1\n",
    ".hidden_2018.csv": b"ano,codmun\n2018,1\n",
}


@pytest.fixture(scope="module")
def catalog(spark):
    areas = [("05001", "Río Añil"), ("05002", "RIO ANIL"), ("05000", "Sin dato")]
    rows = [
        {"cod_mpio": code, "cod_dpto": "05", "nom_mpio": name, "dpto": "Norte"}
        for code, name in areas
    ]
    return area_catalog(make_raw_table(spark, "areas", rows))


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    (source_dir / STAGING_FOLDER).mkdir()
    for name, content in BIRTH_FILES.items():
        (source_dir / STAGING_FOLDER / name).write_bytes(content)
    return str(source_dir)


def test_feed_pages_are_parsed_filtered_and_partitioned_by_year(spark, tmp_path):
    (tmp_path / PAGES_FOLDER).mkdir()
    (tmp_path / PAGES_FOLDER / "0.json").write_text(
        '[{"cod_eve": " 549", "ano": "2016.0", "conteo": "03"}, {"cod_eve": "549", "ano": "2015", "conteo": "1"}]\n'
        '{"cod_eve": "549", "ano": "2023", "conteo": "3d"}\n{"cod_eve": "549", "conteo": "1"}\n'
        '{"cod_eve": "550", "ano": "2016", "conteo": "2", "cod_mun_o": "5001"}\n{"cod_eve": "550", "ano": "2017"}\n'
    )
    cases_df = queries.ingest_case_feed(spark, str(tmp_path), f"{tmp_path}/cases")
    assert sorted(cases_df.select("year", "cases").collect()) == [
        (2016, 3),
        (2023, None),
    ]
    assert sorted(path.name for path in tmp_path.glob("cases/year=*")) == [
        "year=2016",
        "year=2023",
    ]
    manifest = read_manifest(spark, f"{tmp_path}/cases")
    assert (
        manifest["rows"],
        manifest["years"]["2016"]["cases"],
        len(manifest["digest"]),
    ) == (2, 3, 64)
    deaths = sorted(queries.ingest_death_feed(spark, str(tmp_path)).collect())
    assert deaths == [
        ("2016", 1, 2, 0, 1, 0),
        ("2017", 1, 0, 1, 0, 0),
        ("all", 2, 2, 1, 1, 0),
    ]


def test_feed_without_deaths_returns_zero_totals(spark, tmp_path):
    deaths_df = store_feed(
        make_raw_table(spark, "case_reports", [{"cod_eve": "549", "ano": "2016"}]),
        str(tmp_path),
        DEATH_EVENT_CODE,
    )
    assert summarize_deaths(deaths_df).collect() == [("all", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    ("table", "store"),
    [
        ("case_reports", store_feed),
        ("areas", store_catalog),
        ("enrolment", store_enrolment),
    ],
)
def test_empty_source_raises_without_writing(spark, tmp_path, table, store):
    with pytest.raises(EmptySourceError):
        store(make_raw_table(spark, table, []), f"{tmp_path}/table")
    assert not list(tmp_path.iterdir())


def test_catalog_deduplicates_codes_keeping_first_in_sort_order(spark):
    areas = [("5001", "second"), ("05001", "first"), ("x", "unreadable")]
    rows = [
        {"cod_mpio": code, "cod_dpto": "5", "nom_mpio": name, "longitud": "-35,58"}
        for code, name in areas
    ]
    (unit,) = area_catalog(make_raw_table(spark, "areas", rows)).collect()
    assert unit == (5001, 5, "05001", "05", "first", None, None, -35.58, None)


def test_census_skips_header_rows_and_applies_corrections(spark, tmp_path):
    sheet_rows = [
        ("a", "nbi", 9, ["5", "N", "9", "banner", "1"]),
        ("a", "nbi", 30, ["5", "N", "1", "old", "10", "4"]),
        ("b", "nbi", 10, ["05", " N ", "001", "\tnew ", "12.5"]),
        ("b", "nbi", 11, ["5", "N", "1", "broken", "n/a"]),
        ("b", "nbi", 12, []),
        ("a", "poblacion", 9, ["5001", "N", "U", "200000", "199999", "1"]),
        ("a", "poblacion", 10, ["5002", "N", "V", "0", "0", "0"]),
    ]
    sheets_df = create_local_df(
        spark,
        sheet_rows,
        "workbook STRING, sheet STRING, row_no BIGINT, cells ARRAY<STRING>",
    )
    assert write_poverty(sheets_df, str(tmp_path)).collect() == [
        (5001, 5, "N", "new", 12.5, *[None] * 8)
    ]
    manifest = read_manifest(spark, str(tmp_path))
    assert (manifest["poverty_total"]["median"], manifest["poorest"][0]["unit"]) == (
        12.5,
        5001,
    )
    population_df = extract_population_counts(sheets_df).select(
        "unit", "parent", "pct_rural", "pct_urban"
    )
    assert sorted(population_df.collect()) == [
        (5001, 5, 0.0, 100.0),
        (5002, 5, None, None),
    ]


def test_enrolment_keeps_latest_snapshot_per_scheme(spark, tmp_path):
    snapshots = [
        ("1", "C", "2022", "4", "900"),
        ("1", " C", "2022", "10", "10"),
        ("1", "C", "2022", "10", "30"),
        ("1", "S", "2022", "10", "5"),
        ("1", "S", None, "1", "10"),
        ("2", "s", "2022", "4", "7"),
        ("3", None, "2022", "4", "7"),
    ]
    columns = ("codmunicipio", "idregimen", "ano", "mes", "numpersonas")
    raw_df = make_raw_table(
        spark, "enrolment", [dict(zip(columns, row)) for row in snapshots]
    )
    stored_df = store_enrolment(raw_df, str(tmp_path))
    assert sorted(stored_df.collect()) == [
        (1, 30, 10, 0, 0, 40, 25, 75, 0),
        (2, 0, 0, 0, 0, 0, None, None, None),
    ]
    manifest = read_manifest(spark, str(tmp_path))
    assert (manifest["raw_rows"], manifest["periods"], manifest["enrolled"]) == (
        7,
        ["2022-04", "2022-10"],
        40,
    )


def test_resolve_places_uses_first_matching_rule(spark, catalog):
    expected = {
        ("rio-añil.", "NORTE "): (5001, "catalog"),
        ("Puerto Ilvano", "Zarandúa, D.C."): (20001, "parent_override"),
        ("Puerto Ilvano", None): (94001, "unit_override"),
        ("Torve", "Quelmara"): (20004, "alias"),
        ("Torve", "Norte"): (None, "unmatched"),
        ("Sin dato", "Norte"): (None, "unmatched"),
        (None, None): (None, "unmatched"),
    }
    resolved_df = resolve_places(
        create_local_df(spark, expected, "unit_name STRING, parent_name STRING"),
        catalog,
    )
    assert {
        key: row[-2:]
        for key, row in collect_by_key(resolved_df, "unit_name", "parent_name").items()
    } == expected


def test_facilities_count_enabled_institutions_only(spark, catalog, tmp_path):
    clinic = {
        "clpr_codigo": "1",
        "habilitado": "SI",
        "muni_nombre": "Río Añil",
        "depa_nombre": "Norte",
        "nivel": "2.0",
    }
    overrides = [
        {},
        {},
        {"nivel": None, "naju_nombre": "Pública"},
        {"habilitado": "si"},
        {"muni_nombre": "Nowhere"},
    ]
    stored_df = write_facilities(
        make_raw_table(spark, "facilities", [clinic | row for row in overrides]),
        catalog,
        str(tmp_path),
    )
    assert stored_df.collect() == [(5001, 3, 0, 2, 0, 0, 1, 0, 0, 1)]
    manifest = read_manifest(spark, str(tmp_path))
    assert (
        manifest["raw_rows"],
        manifest["kept_rows"],
        manifest["unmatched_rows"],
    ) == (5, 3, 1)


def test_capacity_rules_match_normalized_text(spark, catalog):
    items = [
        ("camas", "Cuidado Intensivo Adultos", "2"),
        ("SALAS", "Quirófano", "1"),
        ("SALAS", "Sala de_Cirugía", "4"),
        ("CAMAS", "Atención del Parto", "N/D"),
        ("SALAS", "Atención del Parto", "9"),
    ]
    columns = (
        "nom_grupo_capacidad",
        "nom_descripcion_capacidad",
        "num_cantidad_capacidad_instalada",
    )
    rows = [
        {"municipio": "RIO ANIL", "departamento": "Norte", **dict(zip(columns, item))}
        for item in items
    ]
    (unit,) = aggregate_capacity(
        make_raw_table(spark, "capacity", rows), catalog
    ).collect()
    assert (
        unit.adult_icu_beds,
        unit.surgery_rooms,
        unit.delivery_beds,
        unit.capacity_score,
    ) == (2, 5, 0, 2)


def test_inventory_reports_staged_file_metadata(spark, staged):
    inventory = collect_by_key(queries.birth_file_inventory(spark, staged), "file_name")
    assert {name: row[3:] for name, row in inventory.items()} == {
        "a_2016.csv": ("utf-8", "comma", 3, 2016, "loaded"),
        "b_2016.txt": ("latin-1", "semicolon", 2, 2016, "loaded"),
        "unnamed.CSV": ("utf-8", "pipe", 2, 2019, "loaded"),
        "_local_2024.csv": ("utf-8", "tab", 1, 2021, "loaded"),
        "mixed.csv": ("utf-8", "comma", 2, None, "no_year"),
        "prose_2018.txt": ("utf-8", None, 0, 2018, "unreadable"),
        "old_2018.bak": ("utf-8", "comma", 1, 2018, "ignored"),
        ".hidden_2018.csv": ("utf-8", "comma", 1, 2018, "ignored"),
    }
    for name, row in inventory.items():
        assert (row.n_bytes, row.sha256) == (
            len(BIRTH_FILES[name]),
            hashlib.sha256(BIRTH_FILES[name]).hexdigest(),
        )


def test_birth_records_are_parsed_from_all_csv_dialects(spark, staged):
    records_df = queries.birth_records(spark, staged).select(
        "line_no", "year", "unit", "age", "weight", "delivery"
    )
    assert Counter(records_df.collect()) == Counter(
        [
            (1, 2016, 5001, 14, 2400, None),
            (3, 2016, 7, None, None, None),
            (4, 2016, 5001, 35, 0, None),
            (1, 2016, 5001, None, None, "CESÁREA"),
            (2, 2016, 5001, None, None, None),
            (1, 2019, 8001, None, None, None),
            (2, 2019, None, None, None, None),
            (1, 2021, 12, None, None, None),
        ]
    )


def test_births_are_aggregated_by_year_and_skipped_files_are_reported(
    spark, staged, tmp_path
):
    totals = collect_by_key(
        queries.ingest_births(spark, staged, str(tmp_path)), "unit", "year"
    )[5001, 2016]
    assert (
        totals.births,
        totals.births_caesarean,
        totals.births_low_weight,
        totals.mean_age,
    ) == (4, 1, 1, 24.5)
    manifest = read_manifest(spark, str(tmp_path))
    assert manifest["births_per_year"] == {"2016": 5, "2019": 1, "2021": 1}
    assert manifest["files"] == {
        "loaded": 4,
        "no_year": 1,
        "unreadable": 1,
        "ignored": 2,
    }
    inventory_json = "".join(
        path.read_text() for path in tmp_path.glob("_files/*.json")
    )
    assert hashlib.sha256(BIRTH_FILES["mixed.csv"]).hexdigest() in inventory_json


def test_dry_run_or_empty_staging_folder_writes_nothing(spark, staged, tmp_path):
    (tmp_path / STAGING_FOLDER).mkdir()
    assert (
        queries.ingest_births(spark, staged, f"{tmp_path}/births", dry_run=True).count()
        == 4
    )
    assert queries.ingest_births(spark, str(tmp_path), f"{tmp_path}/births").isEmpty()
    assert not (tmp_path / "births").exists()
