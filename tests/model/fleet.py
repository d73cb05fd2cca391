"""Load a data directory's tables as Python rows and derive the shared datasets used to model the jobs."""

from collections import defaultdict
from datetime import timedelta
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import documents
from tests.model.documents import canonicalize_image, decode, parse

# Maps each op with a JSON body to its record type and target table.
RECORD_TYPES_BY_OP = {
    "container_list": ("container", "containers"),
    "container_inspect": ("inspection", "inspections"),
    "image_list": ("image", "images"),
    "image_get": ("image", "images"),
    "container_create": ("create_response", "create_responses"),
    "image_pull": ("transfer", "transfer_messages"),
    "image_push": ("transfer", "transfer_messages"),
    "image_build": ("build", "build_messages"),
    "image_remove": ("removal", "removal_messages"),
}
TRANSFER_OPS = ("image_pull", "image_push")
MESSAGE_OPS = (*TRANSFER_OPS, "image_build", "image_remove")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def extend(row, **extra_fields):
    return SimpleNamespace(**{**vars(row), **extra_fields})


def order(row):
    return row.ts, row.request_id, row.seq


def row_key(row):
    return row.host, row.request_id, row.seq


def millis_between(start, end):
    return (
        None
        if start is None or end is None
        else (end - start) // timedelta(milliseconds=1)
    )


def strip_leading_slash(name):
    return name and name.removeprefix("/")


def is_ok(row):
    if row.op in ("container_logs", "image_pull", "image_push", "image_build"):
        return row.http_status == 200 and row.chunked
    if row.op in ("container_create", "image_tag"):
        return row.http_status == 201
    if row.op in (
        "container_start",
        "container_stop",
        "container_restart",
        "container_remove",
    ):
        return row.http_status == 204
    return row.http_status == 200 and (row.op in RECORD_TYPES_BY_OP or row.op == "ping")


def registry_of(image_name):
    parts, _ = documents.split_image(image_name)
    return "(invalid)" if parts is None else parts[0] or "(default)"


def get_repo_tags(image):
    return sorted(set(image["RepoTags"]) - {"<none>:<none>"})


class Fleet:
    def __init__(self, data_dir):
        self.data_dir = str(data_dir)

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def rows(self):
        """Return the deduplicated capture rows in capture order."""
        return sorted(
            {row_key(row): row for row in self.table("captures")}.values(), key=order
        )

    def ok_rows(self, *ops):
        return [row for row in self.rows if row.op in ops and is_ok(row)]

    @cached_property
    def _records(self):
        records = []
        for row in self.ok_rows(*RECORD_TYPES_BY_OP):
            if row.op in MESSAGE_OPS and row.chunked and not row.body:
                continue
            payload = parse(row.body)
            elements = [payload]
            if row.op.endswith("_list") or (
                row.op == "image_remove" and not row.chunked
            ):
                elements = (
                    payload
                    if type(payload) is list
                    else [payload if payload is documents.MALFORMED else None]
                )
            for pos, element in enumerate(elements):
                doc, reason = decode(RECORD_TYPES_BY_OP[row.op][0], element)
                records.append(extend(row, pos=pos, doc=doc, reason=reason))
        return records

    def records(self, *ops):
        return [record for record in self._records if record.op in ops]

    def valid(self, *ops):
        return [record for record in self.records(*ops) if record.doc]

    @cached_property
    def chunks(self):
        return [
            extend(row, container=row.target, text=row.body or "")
            for row in self.ok_rows("container_logs")
        ]

    @cached_property
    def requests(self):
        records_by_request = group_by(
            self._records, lambda record: (record.host, record.request_id)
        )
        requests = {}
        for key, rows in group_by(
            self.rows, lambda row: (row.host, row.request_id)
        ).items():
            rows.sort(key=lambda row: row.seq)
            messages = (
                sorted(records_by_request[key], key=lambda record: record.seq)
                if is_ok(rows[0])
                else []
            )
            fault = next(
                (m for m in messages if m.reason or m.doc.get("kind") == "error"), None
            )
            is_complete = (
                any(row.is_last for row in rows) and len(rows) == rows[-1].seq + 1
            )
            error = (
                fault and (fault.reason or fault.doc["Error"])
                if is_ok(rows[0])
                else f"http_{rows[0].http_status}"
            )
            requests[key] = extend(
                rows[0],
                rows=rows,
                ok=is_ok(rows[0]),
                start=min(row.ts for row in rows),
                end=max(row.ts for row in rows),
                complete=is_complete,
                messages=messages,
                fault=fault,
                error=error,
                outcome=(
                    "failed"
                    if error is not None
                    else "succeeded" if is_complete else "incomplete"
                ),
            )
        return requests

    def requests_of(self, *ops):
        return [request for request in self.requests.values() if request.op in ops]

    def newest_lists(self, op):
        return {
            row_key(row) for row in {row.host: row for row in self.ok_rows(op)}.values()
        }

    def _current(self, op):
        latest_snapshot_keys = self.newest_lists(op)
        return {
            (r.host, r.doc["Id"]): r
            for r in self.valid(op)
            if row_key(r) in latest_snapshot_keys
        }

    @cached_property
    def containers(self):
        return self._current("container_list")

    @cached_property
    def images(self):
        return self._current("image_list")

    @cached_property
    def inspections(self):
        return {(r.host, r.doc["Id"]): r for r in self.valid("container_inspect")}

    @cached_property
    def tag_holders(self):
        """Return image IDs grouped by (host, tag)."""
        image_ids_by_tag = defaultdict(list)
        for (host, image_id), record in self.images.items():
            for tag in get_repo_tags(record.doc):
                image_ids_by_tag[host, tag].append(image_id)
        return dict(image_ids_by_tag)

    @cached_property
    def _names(self):
        sorted_inspections = sorted(
            self.inspections.values(), key=lambda r: (r.doc["Created"], r.doc["Id"])
        )
        return {
            (r.host, strip_leading_slash(r.doc["Name"])): r.doc["Id"]
            for r in sorted_inspections
        }

    def leads_to(self, host, name):
        return self._names.get((host, strip_leading_slash(name)))

    @cached_property
    def specs(self):
        specs = []
        for row in self.table("container_specs"):
            cfg, cfg_reason = decode("config", parse(row.config))
            hc, hc_reason = decode(
                "host_config", {} if row.host_config is None else parse(row.host_config)
            )
            specs.append(
                extend(
                    row,
                    cfg=cfg,
                    cfg_reason=cfg_reason,
                    hc=hc,
                    hc_reason=hc_reason,
                    reason=cfg_reason or hc_reason,
                )
            )
        return specs

    @property
    def valid_specs(self):
        return [spec for spec in self.specs if not spec.reason]

    @cached_property
    def logins(self):
        """Return (host, ordinal, url, username, reason) for each login file entry."""
        entries = []
        for row in self.table("login_files"):
            login_config = parse(row.login_json)
            if not documents.is_object(login_config):
                entries.append(
                    (row.host, 0, None, None, decode("login", login_config)[1])
                )
                continue
            for ordinal, (url, entry) in enumerate(login_config.items()):
                doc, reason = decode("login", entry)
                entries.append(
                    (row.host, ordinal, url, doc and doc["username"], reason)
                )
        return entries

    def login_for(self, host, image):
        """Return the host's login for the image's registry as (registry_url, matched_by, login_url, username, ordinal)."""

        def extract_hostname(url):
            return url.split("://")[-1].split("/")[0].split(":")[0].lower()

        registry_url = (
            documents.split_image(image)[0][0] or "https://index.hub.example/v1/"
        )
        candidates = [
            (url, user, ordinal)
            for h, ordinal, url, user, reason in self.logins
            if h == host and not reason
        ]
        for matched_by, normalize in (("exact", str), ("hostname", extract_hostname)):
            for login in candidates:
                if normalize(login[0]) == normalize(registry_url):
                    return registry_url, matched_by, *login
        return registry_url, "none", None, None, None

    @cached_property
    def _inspections_by_host(self):
        return group_by(self.inspections.values(), lambda record: record.host)

    def find_containers(self, host, key):
        """Look up containers by ID, then name, then short ID, and return (matched_by, documents)."""
        docs = [record.doc for record in self._inspections_by_host[host]]
        return first_matching_level(
            id=[doc for doc in docs if doc["Id"] == key],
            name=[
                doc
                for doc in docs
                if strip_leading_slash(doc["Name"]) == strip_leading_slash(key)
            ],
            short_id=[doc for doc in docs if doc["Id"][:12] == key],
        )

    def means(self, host, key, as_of=None):
        """Resolve a lookup key to a container ID as of the given time, or return None if unresolved."""
        if (host, key) in self.inspections:
            return key
        docs = [
            r.doc
            for r in self._inspections_by_host[host]
            if as_of is None or r.doc["Created"] <= as_of
        ]
        name_matches = [
            (doc["Created"], doc["Id"])
            for doc in docs
            if strip_leading_slash(doc["Name"]) == strip_leading_slash(key)
        ]
        short_id_matches = [doc["Id"] for doc in docs if doc["Id"][:12] == key]
        return (
            max(name_matches)[1]
            if name_matches
            else short_id_matches[0] if len(short_id_matches) == 1 else None
        )

    @cached_property
    def _images_by_host(self):
        return group_by(self.images.values(), lambda record: record.host)

    def find_images(self, host, key):
        """Look up images by ID, then name, then short ID, and return (matched_by, documents)."""
        docs = [record.doc for record in self._images_by_host[host]]
        return first_matching_level(
            id=[doc for doc in docs if doc["Id"] == key],
            name=[doc for doc in docs if canonicalize_image(key) in get_repo_tags(doc)],
            short_id=[doc for doc in docs if doc["Id"][:12] == key],
        )

    @cached_property
    def contexts(self):
        files = {(row.context, row.path): row for row in self.table("context_files")}
        return dict(group_by(files.values(), lambda row: row.context))


def first_matching_level(**matches_by_level):
    return next(
        ((level, matches) for level, matches in matches_by_level.items() if matches),
        (None, []),
    )


def is_safe_path(path):
    return path.startswith("/") and not {"", ".", ".."} & set(path.split("/")[1:])
