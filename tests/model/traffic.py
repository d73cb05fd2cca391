"""Expected rows for the API call, transfer, run, build and log jobs."""

import hashlib
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import groupby

from tests.model.documents import canonicalize_image, trim
from tests.model.fleet import (
    MESSAGE_OPS,
    TRANSFER_OPS,
    Fleet,
    strip_leading_slash,
    group_by,
    is_ok,
    is_safe_path,
    millis_between,
    order,
    registry_of,
    row_key,
)

CHANNELS = ("stdout", "stderr")


def _march_date(day):
    return datetime(2025, 3, day, tzinfo=timezone.utc)


def classify_api_calls(fleet):
    def classify_outcome(r):
        resource, _, action = r.op.partition("_")
        if r.ok:
            return "ok"
        if r.op == "ping":
            return "server_error"
        if r.op == "container_stop" and r.http_status == 304:
            return "already_stopped"
        targets_container = resource == "container" and action in (
            "inspect",
            "start",
            "stop",
            "restart",
            "remove",
            "logs",
        )
        if r.http_status == 404 and targets_container:
            return "container_not_found"
        if r.http_status == 404 and (
            r.op == "container_create"
            or resource == "image"
            and action in ("get", "push", "tag", "remove")
        ):
            return "image_not_found"
        return "server_error" if r.http_status == 500 else "unknown_response"

    return [
        (*key, r.op, r.target, r.http_status, r.start, classify_outcome(r))
        for key, r in fleet.requests.items()
    ]


def api_error_rollup(fleet):
    for level in ("op_day", "op", "day", "host", "total"):

        def group_key(r):
            values = {"op": r.op, "day": str(r.start.date()), "host": r.host}
            return tuple(
                value if name in level else "all" for name, value in values.items()
            )

        for values, calls in group_by(fleet.requests.values(), group_key).items():
            failures = sum(not r.ok for r in calls)
            yield level, *values, len(calls), failures, sum(
                r.http_status == 500 for r in calls
            ), failures / len(calls)


def failed_call_messages(fleet):
    outcomes = {row[:2]: row[-1] for row in classify_api_calls(fleet)}

    def group_key(call):
        text = trim("".join(row.body or "" for row in call.rows if not is_ok(row)))
        if call.target:
            text = re.sub(
                rf"(?<![\w-]){re.escape(call.target)}(?![\w-])", "<target>", text
            )
        return (
            call.op,
            call.http_status,
            outcomes[call.host, call.request_id],
            re.sub("[0-9]+", "#", text),
        )

    for values, calls in group_by(
        (call for call in fleet.requests.values() if not call.ok), group_key
    ).items():
        timestamps = [call.ts for call in calls]
        yield *values, len(calls), len({call.host for call in calls}), min(
            timestamps
        ), max(timestamps)


def restart_loops(fleet):
    combined = Fleet(fleet.data_dir)
    combined.rows = sorted(
        {
            row_key(row): row for row in fleet.rows + fleet.table("staging_captures")
        }.values(),
        key=order,
    )
    starts = combined.requests_of("container_start", "container_restart")
    for key, calls in group_by(
        starts,
        lambda call: (call.host, combined.means(call.host, call.target, call.start)),
    ).items():
        sessions = []
        for start in sorted(
            call.start for call in calls if call.ok and key[1] is not None
        ):
            if not sessions or start - sessions[-1][-1] > timedelta(minutes=5):
                sessions.append([])
            sessions[-1].append(start)
        for times in (times for times in sessions if len(times) >= 5):
            doc = combined.inspections[key].doc
            failures = sum(not c.ok and times[0] <= c.start <= times[-1] for c in calls)
            policy = (
                doc["HostConfig"]["RestartPolicy"]["Name"].replace("-", "_") or "never"
            )
            yield *key, times[0], times[-1], len(times), failures, doc["Config"][
                "Image"
            ], policy


def capture_completeness(fleet):
    key_counts = Counter(map(row_key, fleet.table("captures")))
    for key, requests in group_by(
        fleet.requests.values(), lambda r: (r.host, r.start.date())
    ).items():
        rows = [row for request in requests for row in request.rows]
        yield (
            *key,
            len(requests),
            sum(not r.complete for r in requests),
            len(rows),
            sum(key_counts[row_key(row)] - 1 for row in rows),
            sum(r.rows[-1].seq + 1 - len(r.rows) for r in requests),
            sum(row.received_at - row.ts > timedelta(hours=1) for row in rows),
            max(millis_between(row.ts, row.received_at) for row in rows),
        )


def host_outages(fleet):
    failures = group_by(
        (r for r in fleet.requests.values() if r.op != "ping" and not r.ok),
        lambda r: r.host,
    )
    for host, pings in group_by(
        (row for row in fleet.rows if row.op == "ping"), lambda row: row.host
    ).items():
        runs = [
            list(run) for _, run in groupby(pings, lambda ping: ping.http_status == 200)
        ]
        outages = [
            (run, next_run and next_run[0].ts)
            for run, next_run in zip(runs, runs[1:] + [None])
            if run[0].http_status != 200
        ]
        for outage_no, (run, end_ts) in enumerate(outages, start=1):
            start_ts = run[0].ts
            failed_calls = sum(
                start_ts <= r.start and (end_ts is None or r.start < end_ts)
                for r in failures[host]
            )
            yield host, outage_no, start_ts, end_ts, millis_between(
                start_ts, end_ts
            ), len(run), failed_calls


def stream_call_windows(fleet):
    def get_window_starts(ts):
        latest_start = ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0)
        return [latest_start - timedelta(minutes=15 * offset) for offset in range(4)]

    calls = [
        (start, row)
        for row in fleet.rows
        if row.seq == 0
        for start in get_window_starts(row.ts)
    ]
    for key, window_calls in group_by(
        calls, lambda call: (call[0], call[1].op)
    ).items():
        failures = sum(not is_ok(row) for _, row in window_calls)
        yield *key, len(window_calls), failures, failures / len(window_calls)


def transfer_outcomes(fleet):
    for r in fleet.requests_of(*TRANSFER_OPS):
        yield r.host, r.request_id, r.op, r.target, r.outcome, r.error, r.fault and r.fault.seq, len(
            r.rows
        ), r.start, r.end


def stream_transfer_outcomes(fleet):
    return [row[:7] for row in transfer_outcomes(fleet)]


def layer_progress(fleet):
    layer_records = sorted(
        (r for r in fleet.valid(*TRANSFER_OPS) if "Id" in r.doc), key=lambda r: r.seq
    )
    for key, records in group_by(
        layer_records, lambda r: (r.host, r.request_id, r.doc["Id"])
    ).items():
        progress = {}
        for record in records:
            progress |= record.doc.get("ProgressDetail", {})
        yield *key, records[-1].doc["Status"], progress.get("Current"), progress.get(
            "Total"
        ), len(records)


def layer_downloads(fleet):
    progress_records = sorted(
        (r for r in fleet.valid("image_pull") if "ProgressDetail" in r.doc),
        key=lambda r: r.seq,
    )
    latest_records = {(r.host, r.request_id, r.doc["Id"]): r for r in progress_records}
    for key, downloads in group_by(
        latest_records.values(), lambda r: (registry_of(r.target), r.doc["Id"])
    ).items():
        host_groups = group_by(downloads, lambda r: r.host).values()
        sizes = [
            [r.doc["ProgressDetail"]["Current"] for r in records]
            for records in host_groups
        ]
        total_bytes = sum(map(sum, sizes))
        max_sizes = [max(host_sizes) for host_sizes in sizes]
        yield *key, len(downloads), len(sizes), total_bytes, total_bytes - sum(
            max_sizes
        ), total_bytes - max(max_sizes)


def push_provenance(fleet):
    builds_by_host = group_by(
        (r for r in fleet.requests_of("image_build") if r.outcome == "succeeded"),
        lambda r: r.host,
    )
    for push in fleet.requests_of("image_push"):
        image = canonicalize_image(push.target)
        prior_builds = [
            r
            for r in builds_by_host[push.host]
            if image and canonicalize_image(r.target) == image and r.end <= push.start
        ]
        built_at, build_id = max(
            ((r.end, r.request_id) for r in prior_builds), default=(None, None)
        )
        age_ms = millis_between(built_at, push.start)
        yield push.host, push.request_id, image, push.outcome, push.start, build_id, built_at, age_ms


def image_removal_outcomes(fleet):
    for r in fleet.requests_of("image_remove"):
        kind_counts = Counter(
            message.doc["kind"] for message in r.messages if message.doc
        )
        yield r.host, r.request_id, r.target, r.start, r.outcome, r.error, kind_counts[
            "untagged"
        ], kind_counts["deleted"]


def container_commands(fleet):
    def resolve_container(request):
        _, matches = fleet.find_containers(request.host, request.target)
        if len(matches) == 1:
            return request.host, matches[0]["Id"], matches[0]["Config"]["Image"]
        return request.host, request.target, None

    ops = [f"container_{action}" for action in ("start", "stop", "restart", "remove")]
    for key, requests in group_by(fleet.requests_of(*ops), resolve_container).items():
        successful = sorted(
            (r for r in requests if r.ok), key=lambda r: (r.start, r.request_id)
        )
        failures = sum(
            not r.ok and (r.op, r.http_status) != ("container_stop", 304)
            for r in requests
        )
        last_command = (
            (successful[-1].op, successful[-1].start) if successful else (None, None)
        )
        yield *key, *(
            sum(r.op == op for r in successful) for op in ops
        ), failures, *last_command


def registry_reliability(fleet):
    bytes_by_request = Counter()
    for host, request_id, _, _, current_bytes, _, _ in layer_progress(fleet):
        bytes_by_request[host, request_id] += current_bytes or 0
    for key, transfers in group_by(
        fleet.requests_of(*TRANSFER_OPS),
        lambda r: (registry_of(r.target), r.op, r.start.date()),
    ).items():
        succeeded, failed, incomplete = (
            sum(r.outcome == name for r in transfers)
            for name in ("succeeded", "failed", "incomplete")
        )
        error_counts = Counter(r.error for r in transfers if r.outcome == "failed")
        top_error = min(
            error_counts, key=lambda error: (-error_counts[error], error), default=None
        )
        failure_rate = failed / (succeeded + failed) if succeeded + failed else None
        total_bytes = sum(bytes_by_request[r.host, r.request_id] for r in transfers)
        yield *key, len(
            transfers
        ), succeeded, failed, incomplete, failure_rate, top_error, total_bytes


def stream_messages(fleet):
    for r in fleet.valid(*MESSAGE_OPS):
        doc = r.doc
        detail = next(
            doc[key]
            for key in ("Status", "Error", "Stream", "Untagged", "Deleted")
            if key in doc
        )
        detail = trim(detail) if doc["kind"] == "output" else detail
        yield *row_key(r), r.pos, r.op, r.target, r.ts, doc["kind"], detail, doc.get(
            "Id"
        ), doc.get("ProgressDetail", {}).get("Current")


def _run_events(fleet):
    for r in fleet.valid("image_pull"):
        if r.run_id is not None:
            yield r, 0, "creating_image", r.doc["kind"], r.doc.get(
                "Error", r.doc.get("Status")
            ), None
    for row in fleet.ok_rows("container_start"):
        if row.run_id is not None:
            yield row, 1, "container_started", None, None, row.target


def stream_run_events(fleet):
    return [
        (*row_key(row), row.run_id, row.ts, *rest) for row, *rest in _run_events(fleet)
    ]


def run_timeline(fleet):
    for key, events in group_by(
        _run_events(fleet), lambda event: (event[0].host, event[0].run_id)
    ).items():
        events.sort(
            key=lambda e: (
                e[1],
                fleet.requests[key[0], e[0].request_id].start,
                e[0].request_id,
                e[0].seq,
            )
        )
        for pos, (row, phase, kind, *rest) in enumerate(events):
            yield *key, pos, phase, kind, row.request_id, row.seq, row.ts, *rest


def run_outcomes(fleet):
    for key, calls in group_by(
        (r for r in fleet.requests.values() if r.run_id is not None),
        lambda r: (r.host, r.run_id),
    ).items():
        rows = sorted((row for call in calls for row in call.rows), key=order)
        creates, starts = (
            [row for row in rows if row.op == op]
            for op in ("container_create", "container_start")
        )
        pulls = [call for call in calls if call.op == "image_pull"]
        started = next(filter(is_ok, starts), None)
        stages = {
            "started": started,
            "pull_failed": any(pull.outcome == "failed" for pull in pulls),
            "start_failed": starts,
            "created": any(map(is_ok, creates)),
            "not_created": True,
        }
        outcome = next(name for name, reached in stages.items() if reached)
        image = canonicalize_image(creates[0].target) if creates else None
        yield *key, image, bool(
            pulls
        ), outcome, started and started.target, started and millis_between(
            rows[0].ts, started.ts
        )


def _build_output_text(record):
    return (
        trim(record.doc["Stream"])
        if record.doc and record.doc["kind"] == "output"
        else None
    )


def build_outcomes(fleet):
    for r in fleet.requests_of("image_build"):
        texts = [
            text for text in map(_build_output_text, r.messages) if text is not None
        ]
        error_code = r.fault and r.fault.doc and r.fault.doc["ErrorDetail"].get("Code")
        yield r.host, r.request_id, r.target, r.outcome, r.error, error_code, len(
            texts
        ), "\n".join(texts), millis_between(r.start, r.end)


def build_step_times(fleet):
    step_runs = []
    for build in fleet.requests_of("image_build"):
        steps = []
        for message in build.messages:
            if match := re.fullmatch(
                r"Step [0-9]+ : (.+)", _build_output_text(message) or "", re.DOTALL
            ):
                steps.append((match[1], []))
            if steps:
                steps[-1][1].append(message)
        for (instruction, messages), end in zip(
            steps, [messages[0].ts for _, messages in steps[1:]] + [build.end]
        ):
            cached = "=> cached" in map(_build_output_text, messages)
            failed = None in map(_build_output_text, messages)
            step_runs.append(
                (
                    instruction,
                    cached,
                    failed,
                    max(millis_between(messages[0].ts, end), 0),
                )
            )
    for instruction, steps in group_by(step_runs, lambda run: run[0]).items():
        _, cached, failed, durations = zip(*steps)
        yield instruction, len(steps), sum(cached), sum(failed), sum(durations), max(
            durations
        )


def build_report(fleet):
    for key, row in {
        (row.host, row.request_id): row for row in fleet.table("build_requests")
    }.items():
        members = fleet.contexts.get(row.context)
        status = (
            "missing"
            if not members
            else (
                "packed"
                if all(is_safe_path(member.path) for member in members)
                else "unsafe"
            )
        )
        sizes = [
            len(member.content or b"") for member in members or [] if not member.is_dir
        ]
        build = fleet.requests.get(key)
        yield (
            *key,
            row.context,
            canonicalize_image(row.image_ref),
            row.use_cache is not False,
            row.remove_intermediate is not False,
            row.always_pull is True,
            status,
            *((len(sizes), sum(sizes)) if status == "packed" else (None, None)),
            *(
                (build.outcome, build.error)
                if build and build.op == "image_build"
                else ("not_captured", None)
            ),
        )


def size_and_digest(member):
    content = member.content or b""
    return (
        (0, None)
        if member.is_dir
        else (len(content), hashlib.sha256(content).hexdigest())
    )


def pack_build_contexts(fleet):
    for context, members in fleet.contexts.items():
        if all(is_safe_path(member.path) for member in members):
            for pos, member in enumerate(
                sorted(members, key=lambda member: member.path)
            ):
                mode = (
                    member.mode
                    if member.mode is not None
                    else 0o755 if member.is_dir else 0o644
                )
                yield context, pos, member.path[
                    1:
                ], member.is_dir, mode, *size_and_digest(member), "", 0, 0, 0


def ingest_logs(fleet):
    return [(*row_key(c), c.container, c.channel, c.ts, c.text) for c in fleet.chunks]


def follow_logs(fleet):
    return [
        row
        for row in ingest_logs(fleet)
        if row[4] in CHANNELS and row[5] >= _march_date(5)
    ]


def follow_container_logs(fleet):
    lookups = [row for row in fleet.table("lookup_keys") if row.kind == "container"]
    followed_containers = {
        (row.host, fleet.means(row.host, row.lookup_key)) for row in lookups
    }
    for c in fleet.chunks:
        container_id = fleet.means(c.host, c.container, c.ts)
        if (
            container_id is not None
            and (c.host, container_id) in followed_containers
            and c.channel in CHANNELS
        ):
            yield *row_key(
                c
            ), container_id, c.channel, c.ts, f"{c.ts:%Y-%m-%dT%H:%M:%S.%fZ} {c.text}"


def filter_logs(fleet):
    container_keys = {
        (row.host, row.lookup_key)
        for row in fleet.table("lookup_keys")
        if row.kind == "container" and row.lookup_key is not None
    }
    for c in fleet.chunks:
        if (
            (c.host, c.container) in container_keys
            and c.channel == "stdout"
            and c.ts >= _march_date(8)
        ):
            yield *row_key(
                c
            ), c.container, c.ts, f"{c.ts:%Y-%m-%dT%H:%M:%S.%fZ} {c.text}"


def tail_logs(fleet, limit=20):
    for chunks in group_by(
        (c for c in fleet.chunks if c.channel in CHANNELS),
        lambda c: (c.host, c.container),
    ).values():
        for rank_from_end, c in enumerate(chunks[::-1][:limit], start=1):
            yield *row_key(c), c.container, rank_from_end, c.channel, c.ts, c.text


def first_match(fleet):
    matches = [(c, c.text) for c in fleet.chunks if "ready to serve" in c.text]
    matches += [
        (r, _build_output_text(r))
        for r in fleet.valid("image_build")
        if "warning" in (_build_output_text(r) or "")
    ]
    for key, request_matches in group_by(
        matches, lambda match: (match[0].host, match[0].request_id)
    ).items():
        row, text = min(request_matches, key=lambda match: match[0].seq)
        yield *key, row.op, row.target, row.seq, row.ts, text, millis_between(
            fleet.requests[key].start, row.ts
        )


def assemble_log_lines(fleet):
    sorted_chunks = sorted(
        (c for c in fleet.chunks if c.channel in CHANNELS), key=lambda c: c.seq
    )
    for key, chunks in group_by(
        sorted_chunks, lambda c: (c.host, c.request_id, c.channel)
    ).items():
        chunk_by_offset = [c for c in chunks for _ in c.text]
        for line_no, match in enumerate(
            re.finditer(r"[^\n]*\n|[^\n]+", "".join(c.text for c in chunks))
        ):
            first_chunk = chunk_by_offset[match.start()]
            terminated = match[0].endswith("\n")
            line = match[0][:-1].removesuffix("\r") if terminated else match[0]
            yield *key, line_no, first_chunk.container, first_chunk.ts, line, terminated


def frequent_log_patterns(fleet):
    for channel in CHANNELS:
        pattern_counts = Counter(
            re.sub("[0-9]+", "#", trim(c.text))
            for c in fleet.chunks
            if c.channel == channel and trim(c.text)
        )
        for pattern, chunk_count in pattern_counts.items():
            if chunk_count * 100 >= pattern_counts.total():
                yield channel, pattern, chunk_count, pattern_counts.total()


def crash_last_words(fleet):
    stderr_by_host = group_by(
        (c for c in fleet.chunks if c.channel == "stderr"), lambda c: c.host
    )
    crashes = {
        (r.host, r.doc["Id"], r.doc["State"]["FinishedAt"]): r.doc
        for r in fleet.valid("container_inspect")
        if not r.doc["State"]["Running"]
        and r.doc["State"]["ExitCode"]
        and r.doc["State"]["FinishedAt"]
    }
    for (host, container_id, finished_at), doc in crashes.items():
        aliases = (container_id, container_id[:12], strip_leading_slash(doc["Name"]))
        chunks = [
            c
            for c in stderr_by_host[host]
            if strip_leading_slash(c.container) in aliases
            and -300_000 <= millis_between(finished_at, c.ts) <= 0
        ]
        last_message = (chunks[-1].text, chunks[-1].ts) if chunks else (None, None)
        yield host, container_id, finished_at, doc["State"]["ExitCode"], doc["Config"][
            "Image"
        ], len(chunks), *last_message


def stream_stderr_bursts(fleet):
    stderr_chunks = (
        c for c in fleet.chunks if c.channel == "stderr" and c.container is not None
    )
    for key, chunks in group_by(stderr_chunks, lambda c: (c.host, c.container)).items():
        bursts = []
        for chunk in chunks:
            if not bursts or chunk.ts - bursts[-1][-1].ts > timedelta(minutes=5):
                bursts.append([])
            bursts[-1].append(chunk)
        for burst in bursts:
            if len(burst) >= 3:
                yield *key, burst[0].ts, burst[-1].ts, len(burst), sum(
                    len(c.text.encode()) for c in burst
                )
