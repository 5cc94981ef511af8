import inspect
from datetime import date
from pathlib import Path

import pytest

from barcast import cli


def test_every_job_has_subcommand_with_help(capsys):
    assert {
        "forecast",
        "train_models",
        "stream_upsert_bars",
    } < cli.discover_jobs().keys()
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_readme_lists_every_job_with_summary():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name, job in cli.discover_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].rstrip(".").replace("``", "`")
        assert f"| `{name}` | {summary} |" in readme


@pytest.mark.parametrize(
    "job",
    [
        "train_models",
        "tune_regressor",
        "tune_classifier",
        "retune_regressor",
        "resume_training",
    ],
)
def test_search_defaults_to_full_budget(job):
    options = cli.build_parser().parse_args([job, "data", "--output-dir", "models"])
    assert (options.trials, options.min_iterations, options.max_iterations) == (
        15,
        100,
        1000,
    )


def test_options_are_passed_to_job(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "forecast")
    cli.main(
        [
            "forecast",
            odd_dir,
            "--tickers",
            "PEG",
            "--as-of",
            "2025-12-24",
            "--save",
            output_path,
        ]
    )
    [row] = spark.read.parquet(output_path).collect()
    assert (row.ticker, row.bar_date, row["rank"]) == ("PEG", date(2025, 12, 24), 1)
