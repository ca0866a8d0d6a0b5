"""Entry points for the object store and the webhook archive."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions import fields
from landfall.functions.documents import json_object
from landfall.functions.sql import literal, literals
from landfall.operators.evaluation import (
    cached,
    run_concurrently,
    collect_aggregates,
    with_columns,
)
from landfall.operators.joins import anti_join
from landfall.operators.profile import field_type_counts
from landfall.plans.archive import files, profiles
from landfall.plans.archive.payloads import (
    ARCHIVE_FOLDER,
    BACKUP_FOLDER,
    extract_payload_keys,
)
from landfall.schemas import BUCKET_OBJECTS, TEXT, build_schema
from landfall.settings import DEFAULTS, Settings
from landfall.sources.datasets import OBJECTS, Inputs
from landfall.sources.folders import Folder
from landfall.sources.objects import filter_non_empty
from landfall.sources.stages import RAW_FOLDER, STAGING_FOLDER
from landfall.sources.stores import list_files
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace

COPY_FOLDER = "historical"

_STORE_SCHEMA = build_schema(store=TEXT)


def _read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.lines(inputs.objects(ARCHIVE_FOLDER))


def bucket_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory the object store to show which folders receive files and how many."""
    return files.build_inventory(Inputs(spark, data_dir).listing([""]))


def bucket_prefix_listing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    store: str | None = None,
    prefixes: tuple[str, ...] = (),
) -> DataFrame:
    """List objects and their sizes under the given key prefixes to preview a load's input.

    ``store`` is an optional file store location to list instead of the data folder. The default
    prefixes cover the raw documents, the backups, the archive and today's staging folder. Emits
    a warning for each empty prefix.
    """
    workspace = Workspace(spark, "bucket_prefix_listing", settings)
    default_folders = (
        RAW_FOLDER,
        BACKUP_FOLDER,
        ARCHIVE_FOLDER,
        f"{STAGING_FOLDER}/{settings.today:%Y/%m/%d}",
    )
    requested_prefixes = list(dict.fromkeys(prefixes)) or [
        f"{folder}/" for folder in default_folders
    ]
    if store:
        listing_df = list_files(spark, Folder(spark, store).uri, requested_prefixes)
    else:
        listing_df = Inputs(spark, data_dir).listing(requested_prefixes)
    listing_df = workspace.keep("prefix_listing", listing_df)
    found_prefixes = {
        row.prefix for row in files.aggregate_by_prefix(listing_df).collect()
    }
    workspace.warn(
        "empty_prefix",
        (
            {"prefix": prefix}
            for prefix in requested_prefixes
            if prefix not in found_prefixes
        ),
    )
    return files.with_prefix_totals(listing_df)


def history_archive_copy(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    destination: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Copy the archive's files unchanged into ``historical/`` of another store.

    Returns the size and checksum of each copy as read back. Failed copies are recorded and
    retried on the next run. The default destination is ``store`` in the work folder. If
    ``packed`` is true, the files are written there as table rows. This also supports stores that
    only Spark can access, for which the job would otherwise fail.
    """
    workspace = Workspace(spark, "history_archive_copy", settings)
    inputs = Inputs(spark, data_dir)
    root_uri = Folder(spark, destination or workspace.folder.child("store")).uri
    manifest = workspace.table(
        "archive_copies", files.COPY_RESULT_SCHEMA, key=["source_key"]
    )
    archive_df = inputs.spread(
        filter_non_empty(inputs.objects(ARCHIVE_FOLDER)), OBJECTS
    )
    source_df = files.map_destination_keys(archive_df, ARCHIVE_FOLDER, COPY_FOLDER)
    copied_df = manifest.read(extra=_STORE_SCHEMA).filter(
        f"error IS NULL AND store = {literal(root_uri)}"
    )
    if packed:
        packed_df = files.pack_files(
            source_df, StoredTable(spark, root_uri, BUCKET_OBJECTS), workspace.label
        )
        results_df = anti_join(packed_df, copied_df, ["source_key"])
    else:
        results_df = files.write_files(
            anti_join(source_df, copied_df, ["source_key"]), root_uri
        )
    load = manifest.upsert(
        with_columns(results_df, store=literal(root_uri)), workspace.label
    )
    counts = collect_aggregates(
        manifest.scan([load]), copied="count(sha256)", errors="count(error)"
    )
    workspace.report("copy", **counts)
    return manifest.read().filter("error IS NULL").drop("error")


def history_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived payloads containing each field to find missing fields before a load."""
    return profiles.profile_fields(_read_archived_lines(spark, data_dir))


def history_sampled_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    sample_files: int = profiles.TARGET_SAMPLE_FILES,
) -> DataFrame:
    """Estimate each field's frequency from a sample of a few thousand archive files."""
    workspace = Workspace(spark, "history_sampled_profile", settings)
    inputs = Inputs(spark, data_dir)
    archive_df = inputs.objects(ARCHIVE_FOLDER)
    mean_size_expr = (
        "coalesce(avg(size), 0)" if inputs.store else str(profiles.TYPICAL_FILE_BYTES)
    )
    archive_stats = collect_aggregates(
        archive_df, files="count(*)", mean=mean_size_expr
    )
    sample_df = profiles.sample_files(
        archive_df, archive_stats["files"], archive_stats["mean"], sample_files
    )
    payloads_df = workspace.keep(
        "sampled_payload_keys",
        extract_payload_keys(inputs.lines(sample_df)).drop("line"),
    )
    sample_stats = collect_aggregates(
        payloads_df,
        files_sampled="count(DISTINCT object_key)",
        payloads_sampled="count(*)",
    )
    workspace.report("sample", files_in_all=archive_stats["files"], **sample_stats)
    return profiles.estimate_key_presence(payloads_df)


def history_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of archived payloads by alert type and by trigger type."""
    return profiles.compute_type_distribution(_read_archived_lines(spark, data_dir))


def history_detail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each alert type's detail fields to show what the fixed schema omits."""
    return profiles.profile_alert_data(_read_archived_lines(spark, data_dir))


def history_sample_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save one example payload per alert type as JSON to document the payload structures."""
    workspace = Workspace(spark, "history_sample_payloads", settings)
    first_payloads_df = profiles.get_first_payload_per_type(
        _read_archived_lines(spark, data_dir)
    )
    metadata_columns = ("alert_type", "object_key", "line_no")
    json_expr = json_object(
        {name: name for name in metadata_columns}, payload="payload_json"
    )
    saved_df = workspace.keep(
        "payload_samples",
        first_payloads_df.selectExpr(f"{json_expr} AS value"),
        file_format="text",
    )
    field_specs = {name: fields.text(name) for name in metadata_columns} | {
        "json": fields.json("payload")
    }
    return saved_df.selectExpr(
        f"inline(array({fields.extract_fields('value', field_specs)}))"
    ).selectExpr(
        "alert_type", "object_key", "int(line_no) AS line_no", "json AS payload_json"
    )


def raw_payload_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    examples: int = 3,
) -> DataFrame:
    """Profile the fields and data types in a new sender's raw documents.

    Unreadable files are listed in ``unreadable_raw_files``, and the first documents by object
    key are saved to ``raw_examples``.
    """
    workspace = Workspace(spark, "raw_payload_profile", settings)
    inputs = Inputs(spark, data_dir)
    objects_df = inputs.objects(RAW_FOLDER)
    parsed_df = profiles.parse_raw_documents(inputs.spread(objects_df, OBJECTS)).drop(
        "text"
    )
    valid_df = parsed_df.filter("kinds IS NOT NULL")
    invalid_df = parsed_df.filter("kinds IS NULL")

    def save_examples() -> list[str]:
        keys = [key for key, _ in valid_df.orderBy("object_key").take(examples)]
        examples_df = objects_df.filter(f"object_key IN ({literals(keys) or 'NULL'})")
        json_expr = json_object({"object_key": "object_key"}, document="text")
        lines_df = profiles.parse_raw_documents(examples_df).selectExpr(
            f"{json_expr} AS value"
        )
        workspace.keep(
            "raw_examples",
            lines_df.orderBy("value").limit(examples),
            file_format="text",
        )
        return keys

    with cached(parsed_df):
        profile_df, invalid_count, example_keys = run_concurrently(
            spark,
            lambda: workspace.keep(
                "raw_field_kinds", field_type_counts(valid_df, "kinds")
            ),
            lambda: workspace.keep(
                "unreadable_raw_files", invalid_df.drop("kinds")
            ).count(),
            save_examples,
        )
    workspace.report("documents", unreadable_files=invalid_count, examples=example_keys)
    return profile_df
