"""Tests for the command-line interface and settings files."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import assert_matches_spec, rows
from twinledger import Settings
from twinledger.catalog import discover_jobs
from twinledger.cli import main
from twinledger.plans.segments.publishing import segment_table
from twinledger.sources.bank import Bank

EXAMPLES = Path(__file__).parents[1] / "examples"


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_customer_search_prints_preview(spark, tiny_bank, capsys):
    main(["customer_search", tiny_bank, "2"])
    assert "Risk - Needs Re-appraisal" in capsys.readouterr().out


def test_job_writes_output_for_as_of_date(spark, tiny_bank, tmp_path):
    main(
        [
            "publish_segments",
            tiny_bank,
            "--as-of",
            "2025-07-31",
            "--output",
            str(tmp_path),
            "--catalog-table",
            "july",
        ]
    )
    for output_df in (segment_table(spark, tmp_path).read(), spark.table("july")):
        assert rows(output_df, "as_of_date") == [(date(2025, 7, 31),)] * 3


def test_builds_expires_and_searches_name_index(spark, tiny_bank, tmp_path, capsys):
    for _ in range(2):
        main(["customer_name_index", tiny_bank, "--output", str(tmp_path)])
    capsys.readouterr()
    main(["expire", str(tmp_path), "--keep", "1"])
    assert capsys.readouterr().out.startswith(f"deleted\t1\t{tmp_path}/name_index/v1-")
    main(["search_names", str(tmp_path), "3"])
    assert re.search(r"\| +3\| +3\| +NULL\|", capsys.readouterr().out)


def test_job_applies_settings_file(spark, tiny_bank, tmp_path):
    main(
        [
            "npl_provision",
            tiny_bank,
            "--settings",
            str(EXAMPLES / "settings.toml"),
            "--save",
            str(tmp_path),
        ]
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "npl_provision")), "debt_group", "provision"
    ) == [(0, 0), (1, 3)]


def test_settings_parse_exact_decimals_and_default_omitted_keys():
    thresholds = Settings.from_toml(EXAMPLES / "settings.toml").thresholds
    assert (thresholds.growing_trend, thresholds.unsecured_products) == (
        Decimal("1.10"),
        (5501, 5502, 6000),
    )
    assert thresholds.new_days == 90


def test_rejects_unknown_setting(tmp_path):
    (tmp_path / "settings.toml").write_text("[thresholds]\nlowest_save_score = 500")
    with pytest.raises(TypeError, match="lowest_save_score"):
        Settings.from_toml(tmp_path / "settings.toml")


def test_example_layout_maps_all_segmentation_inputs(spark, awkward_bank):
    settings = Settings.from_toml(EXAMPLES / "vietnamese_warehouse.toml")
    for name, physical_name in settings.layout.tables.items():
        source_exprs = settings.layout.columns[name]
        column_mapping = {
            column: re.match(r"(?:\w+\()?(\w+)", expr)[1]
            for column, expr in source_exprs.items()
        }
        renamed_df = (
            Bank(spark, awkward_bank)[name]
            .select(*column_mapping)
            .toDF(*column_mapping.values())
        )
        renamed_df.createOrReplaceGlobalTempView(physical_name)
    assert_matches_spec(
        discover_jobs()["customer_segments"](spark, "global_temp", settings),
        "customer_segments",
        awkward_bank,
    )
