"""Jobs for image builds and build contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetframe.operators import builds, transfers
from fleetframe.plans import inputs
from fleetframe.sources import archives, outputs
from fleetframe.sources.scratch import materialize
from fleetframe.sources.tables import read_captures, read_table


def build_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each requested context once, and write every request with its result to ``build_report``."""
    output_path = inputs.resolve_output_folder(spark, output_dir)
    build_requests = read_table(spark, data_dir, "build_requests")
    files = builds.get_requested_files(
        read_table(spark, data_dir, "context_files"), build_requests
    )
    contexts = materialize(builds.summarize_contexts(files))
    archives.pack_contexts(files, contexts, output_path)
    report = builds.create_report(
        build_requests, contexts, builds.get_outcomes(read_captures(spark, data_dir))
    )
    return outputs.publish(report, f"{output_path}/build_report")


def pack_build_contexts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a tar archive for each context that has no unsafe paths, then read back and return the members."""
    files = read_table(spark, data_dir, "context_files")
    contexts = materialize(builds.summarize_contexts(files))
    return archives.read_members(
        archives.pack_contexts(
            files, contexts, inputs.resolve_output_folder(spark, output_dir)
        )
    )


def build_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each build's outcome, first error and full transcript."""
    return builds.get_outcomes_with_transcripts(read_captures(spark, data_dir))


def build_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize durations, cache misses and failures by build instruction."""
    return builds.summarize_step_times(
        builds.extract_steps(read_captures(spark, data_dir))
    )


def push_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each push to the build that produced its image, keeping pushes with no recorded build."""
    captures = read_captures(spark, data_dir)
    return builds.match_pushes_to_builds(
        transfers.outcomes(captures, ["image_push"]), builds.get_outcomes(captures)
    )
