"""End-to-end tests that chain the CLI commands as a user would."""

import inspect

import pytest

from pictopic import cli, jobs, schemas
from pictopic.operators.relational import null_non_finite
from pictopic.queries.dataset import Dataset
from pictopic.sources.archive import Archive
from pictopic.sources.images import ImageStore
from pictopic.sources.serving import ServingTable
from pictopic.sources.tables import Table
from tests import by_hand
from tests.helpers import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def site(spark, odd_dir, tmp_path_factory):
    site_dir = tmp_path_factory.mktemp("site")
    null_non_finite(Dataset(spark, odd_dir).table("submissions")).write.json(
        str(site_dir / "feed")
    )
    return site_dir


@pytest.fixture(scope="module")
def run(site, odd_dir):
    """Return a CLI runner. Required path options default to `site/<option name>` unless overridden."""
    fixed_options = {
        "communities": f"{odd_dir}/communities.parquet",
        "recorded_responses": f"{odd_dir}/remote_assets.parquet",
        "writes": f"{odd_dir}/serving_writes.parquet",
        "vision": "pictopic.imaging.stand_ins",
    }

    def run_command(name: str, *flags: str, **path_overrides) -> None:
        argv = [name.replace("_", "-"), *flags]
        for option, parameter in list(
            inspect.signature(getattr(jobs, name)).parameters.items()
        )[1:]:
            if (
                option in fixed_options
                or option in path_overrides
                or parameter.default is parameter.empty
            ):
                value = fixed_options.get(option) or site / path_overrides.get(
                    option, option
                )
                argv.append(f"--{option.replace('_', '-')}={value}")
        cli.main(argv)

    return run_command


@pytest.fixture(scope="module")
def post_ids(odd_dir):
    return sorted(
        {(post["id"],) for post in by_hand.published(odd_dir, use_store=False)}
    )


@pytest.fixture(scope="module")
def archive(spark, site, run):
    run("build_dataset", "--count=20")
    run("ingest", archive="archive", images="images")
    run("compact", archive="archive", images="images", state="state")
    return Archive(spark, site / "archive")


@pytest.fixture(scope="module")
def model(archive, run):
    run("export_csv", target="csv")
    run("train", "--from-csv", archive="csv", report="training")


def test_build_dataset_and_ingest_archive_each_post_once(archive, post_ids):
    assert collect_sorted_rows(archive.read(), "id") == post_ids


def test_individual_jobs_and_end_to_end_pipeline_produce_same_serving_table(
    spark, site, run, model, post_ids
):
    run("reset_serving")
    run("classify", state="classifying")
    run("compact", serving="serving", state="classifying")
    run(
        "feed_to_dashboard", topic="chain-topic", serving="chain-serving", state="chain"
    )
    serving_df = ServingTable(spark, site / "serving").read()
    assert collect_sorted_rows(serving_df, "id") == post_ids
    assert_rows_equal(
        ServingTable(spark, site / "chain-serving").read(),
        collect_sorted_rows(serving_df),
    )
    run("rescore")
    run("refresh_dashboard", "--start=2024-08-01T00:00Z", "--unicode-rules")
    dashboard_rows = collect_sorted_rows(
        Table(spark, site / "figures").read(), "panel", "category", "item"
    )
    assert {("terms", "pol", "vote"), ("terms", "sport", "\U0001f600")} < set(
        dashboard_rows
    )


def test_publish_and_backfill_commands_republish_posts(
    spark, site, run, archive, post_ids
):
    run("publish", topic="again")
    run("backfill", "--count=5", topic="again")
    assert Table(spark, site / "again").read().count() == len(post_ids) + 5
    run("preview", topic="again", state="previewing")
    run("backfill_inline", "--count=9", topic="inline", report="inline-report")
    payload = Table(spark, site / "inline").read().first().msg_value
    assert b'"caption_text":"a ' in payload and b'"image_base64":' in payload
    run("caption_inline", topic="inline", state="captioning")
    sent_ids = collect_sorted_rows(
        Table(spark, site / "inline-report").read().filter("sent"), "id"
    )
    assert sent_ids and sent_ids == collect_sorted_rows(
        Table(spark, site / "captioned").read(), "id"
    )


def test_archive_and_images_round_trip_through_file_export_and_import(
    spark, site, run, model, post_ids
):
    export_dir = str(site / "csv")
    run(
        "import_csv",
        "--strict",
        folder=export_dir,
        target="imported",
        quarantine="refused",
    )
    run("merge_csv", folder=export_dir, archive="merged", quarantine="refused")
    assert all(
        collect_sorted_rows(Table(spark, site / name).read(), "id") == post_ids
        for name in ("imported", "merged")
    )
    run("export_images", folder="loose")
    for _ in range(2):
        run("import_images", folder="loose", images="second-store")
    source_df, imported_df = (
        ImageStore(spark, site / name).read() for name in ("images", "second-store")
    )
    assert collect_sorted_rows(imported_df, "file_name", "content") == (
        stored_images := collect_sorted_rows(source_df, "file_name", "content")
    )
    run(
        "describe_images",
        images="second-store",
        target="described",
        quarantine="undescribed",
    )
    captions_df = (
        Table(spark, site / "described").read().select("file_name", "caption_text")
    )
    rejected_df = (
        Table(spark, site / "undescribed").read().selectExpr("file_name", "NULL")
    )
    assert_rows_equal(
        captions_df.union(rejected_df),
        [(name, by_hand.caption(content)) for name, content in stored_images],
    )
    run("catalogue_images", folder="loose", target="catalogue")
    assert collect_sorted_rows(
        Table(spark, site / "catalogue").read(), "file_name"
    ) == collect_sorted_rows(captions_df, "file_name")


def test_load_writes_and_follow_writes_produce_same_table(spark, site, run):
    run("load_writes", "--rebuild", serving="loaded")
    run("follow_writes", serving="followed", figures="live", state="following")
    loaded_df = ServingTable(spark, site / "loaded").read()
    assert (
        loaded_df.schema == schemas.SERVING
        and not Table(spark, site / "live/terms/figures").read().isEmpty()
    )
    assert_rows_equal(
        ServingTable(spark, site / "followed").read(), collect_sorted_rows(loaded_df)
    )


def test_ingest_rejects_missing_or_conflicting_save_options(run):
    with pytest.raises(ValueError, match="do_not_save"):
        run("ingest")
    with pytest.raises(ValueError, match="do_not_save"):
        run("ingest", "--do-not-save", archive="archive")


def test_query_prints_or_writes_result(spark, odd_dir, tmp_path, capsys):
    cli.main(["query", "confusion_matrix", odd_dir])
    assert "row_share: double" in capsys.readouterr().out
    cli.main(["query", "confusion_matrix", odd_dir, f"--output={tmp_path}/matrix"])
    assert spark.read.parquet(f"{tmp_path}/matrix").count() == 16
