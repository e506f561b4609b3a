from pathlib import Path

from tallyfield.cli import build_parser, jobs


def test_job_parameters_become_cli_options():
    args = build_parser().parse_args(
        ["score_units", "lake", "--year", "2020", "--unit-codes", "05001", "05002"]
    )
    assert args.job is jobs()["score_units"]
    assert (args.model, args.year, args.unit_codes) == (None, 2020, ["05001", "05002"])


def test_help_and_readme_list_every_job():
    for text in (
        build_parser().format_help(),
        (Path(__file__).parents[1] / "README.md").read_text(),
    ):
        assert [name for name in jobs() if name not in text] == []
