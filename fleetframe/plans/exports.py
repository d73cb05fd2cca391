"""Jobs that serialize typed records back to the API's JSON format.

Each job writes JSON Lines containing the record keys and ``body``, and returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetframe.operators import decode, export, quarantine
from fleetframe.plans import inputs
from fleetframe.sources import outputs
from fleetframe.sources.scratch import cached


def export_containers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each host's containers as a single list response."""
    bodies = export.serialize_container_lists(
        inputs.load_current_containers(spark, data_dir)
    )
    return outputs.publish_json(
        bodies, f"{inputs.resolve_output_folder(spark, output_dir)}/container_lists"
    )


def export_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each host's images as a single list response."""
    bodies = export.serialize_image_lists(inputs.load_current_images(spark, data_dir))
    return outputs.publish_json(
        bodies, f"{inputs.resolve_output_folder(spark, output_dir)}/image_lists"
    )


def export_inspections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each container's latest inspection."""
    bodies = export.inspections(inputs.load_current_inspections(spark, data_dir))
    return outputs.publish_json(
        bodies, f"{inputs.resolve_output_folder(spark, output_dir)}/inspections"
    )


def export_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every valid transfer, build and removal message."""
    bodies = export.messages(
        *(inputs.records(spark, data_dir, table) for table in decode.MESSAGE_TABLES)
    )
    return outputs.publish_json(
        bodies, f"{inputs.resolve_output_folder(spark, output_dir)}/messages"
    )


def export_create_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one create request per valid spec, and route invalid specs to ``quarantine``."""
    output_path = inputs.resolve_output_folder(spark, output_dir)
    with cached(inputs.specs(spark, data_dir)) as specs:
        outputs.publish(quarantine.get_spec_rejects(specs), f"{output_path}/quarantine")
        return outputs.publish_json(
            export.serialize_create_requests(specs), f"{output_path}/create_requests"
        )
