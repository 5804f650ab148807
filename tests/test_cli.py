import pytest

from cohortcast import cli


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        job in help_text
        for job in ("run_study", "outcome_labels", "stream_current_risk")
    )
    assert not any(
        helper in help_text
        for helper in ("open_sources", "save_two_stage_model", "read_table")
    )


def test_boolean_parameter_is_parsed_as_flag():
    parser = cli.build_parser(cli.find_jobs())
    assert parser.parse_args(["stream_current_risk", "data", "--in-place"]).in_place
    assert not parser.parse_args(["stream_current_risk", "data"]).in_place


def test_job_accepts_options_and_saves_result(spark, small_data, tmp_path):
    cli.main(
        [
            "top_contrast_features",
            small_data,
            "--top",
            "3",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
