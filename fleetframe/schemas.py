"""Input table schemas, key columns, and the API operations recorded in captures."""

CAPTURES = (
    "host string, op string, request_id string, seq bigint, run_id string, ts timestamp, "
    "target string, http_status int, chunked boolean, is_last boolean, channel string, "
    "body string, received_at timestamp"
)

TABLES = {
    "captures": CAPTURES,
    "staging_captures": CAPTURES,
    "response_dumps": (
        "dump_id bigint, host string, op string, target string, ts timestamp, charset string, content binary"
    ),
    "container_specs": (
        "spec_id bigint, rollout string, host string, container_name string, config string, host_config string"
    ),
    "login_files": "host string, login_json string",
    "lookup_keys": "lookup_id bigint, host string, kind string, lookup_key string",
    "retag_requests": "retag_id bigint, host string, source_ref string, target_ref string, forced boolean",
    "removal_requests": (
        "removal_id bigint, host string, kind string, removal_key string, "
        "forced boolean, prune boolean, remove_volumes boolean"
    ),
    "image_refs": "ref_id bigint, host string, image_ref string",
    "context_files": "context string, path string, is_dir boolean, size bigint, mode int, content binary",
    "build_requests": (
        "request_id string, host string, sent_at timestamp, context string, image_ref string, "
        "use_cache boolean, remove_intermediate boolean, always_pull boolean"
    ),
}

REQUEST_KEY = ("host", "request_id")
# Capture rows with the same key are exact duplicates.
ROW_KEY = (*REQUEST_KEY, "seq")
# A row whose body is a list contains one record per element.
RECORD_KEY = (*ROW_KEY, "pos")
# Sort order for a host's rows; the "latest" row is the last in this order.
CAPTURE_ORDER = ("ts", "request_id", "seq")

TRANSFER_OPS = ("image_pull", "image_push")
MESSAGE_OPS = (*TRANSFER_OPS, "image_build", "image_remove")
CHANNELS = ("stdout", "stderr")


def column_names(table: str) -> list[str]:
    return [field.split()[0] for field in TABLES[table].split(",")]
