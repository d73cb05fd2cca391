"""Generate a small synthetic fleet that covers edge cases and failure modes.

Values are sampled from small pools to produce name collisions, timestamp ties and graph cycles.
Bodies are deliberately corrupted, and the credentials are fake.
"""

import base64
import json
import random
from datetime import timedelta
from itertools import count

from tests.builders import (
    timestamp_at,
    make_capture,
    image,
    inspection,
    listed_container,
)

HOSTS = [
    "h1.east.example",
    "h2.east.example",
    "h3.west.example",
    "hö4",
    "h5.west.example",
    "h6",
]
CONTAINER_IDS = [
    f"{'abcdef012345' if n < 3 else f'{n:012x}'}{n:020x}" for n in range(14)
]
CONTAINER_NAMES = [
    "db",
    "web",
    "cache",
    "Web",
    "größe",
    "a.b",
    "proxy",
    "queue",
    CONTAINER_IDS[5][:12],
    CONTAINER_IDS[6],
]
IMAGES = [
    "app",
    "app:latest",
    "app:v1",
    "App1",
    "team/app:v1",
    "localhost/tool",
    "localhost:5000",
    "reg.example:5000/team/app",
    "old-reg.example:8443/team/a/b:v2",
    "REG.example/app",
    "app@sha256:ab12",
    "🚢x:1",
    "<none>:<none>",
]
INVALID_IMAGES = ["", "a/b/c", "/app", "APP", "app:", "app:v1\n", "x" * 256]
IPS = ["", "0.0.0.0", "127.0.0.1", "::"]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "{",
    "[1,",
    "{} x",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "[null, 3]",
    "<p>notice</p>",
]
LOG_TEXTS = [
    None,
    "",
    "\n",
    "\r",
    "\r\n",
    "a",
    "b\nc",
    "one\r\ntwo\r\r\n\n",
    "ready to serve on 80\n",
    "ready to",
    " serve\n",
    "größe 12 🚢\n",
    "\x00\x1b 7 \n",
    "\u2028x\x85\n",
]
TRANSFER_CHUNKS = [
    "",
    None,
    {"status": "Pulling"},
    {"Status": "Waiting", "Id": "l1"},
    {"status": "Done", "id": "l2", "progressDetail": {}},
    {
        "status": "Fetching",
        "id": "l1",
        "progress": "=>",
        "progressDetail": {"current": 5, "total": 9},
    },
    {
        "status": "Fetching",
        "id": "l1",
        "progress": "=>",
        "ProgressDetail": {"Current": 3, "start": 1},
        "error": "ignored",
    },
    {
        "status": "Fetching",
        "id": "l2",
        "progress": "=>",
        "progressDetail": {"current": "5"},
    },
]
TRANSFER_FAULTS = [
    {"error": "denied"},
    {"Error": "", "status": "x", "id": "l1"},
    {"aux": 1},
    "{",
    "[]",
    " ",
]
BUILD_CHUNKS = [
    "",
    {"stream": "Step 1 : FROM base\n"},
    {"Stream": "Step 22 : RUN a\nb\n"},
    {"stream": "Step 3 : "},
    {"stream": " => cached\n"},
    {"stream": "\x1b[91mwarning: old\n"},
    {"stream": "\n"},
    {"stream": "\u00a0x\u00a0"},
]
BUILD_FAULTS = [
    {"error": "broke", "errorDetail": {"code": 2, "message": "m"}},
    {"Error": "e", "ErrorDetail": {"Message": "m"}},
    {"error": "bare"},
    "{",
]
REMOVAL_MESSAGES = [
    {"Untagged": "app"},
    {"Deleted": "i1"},
    {"Untagged": "a:", "Deleted": "i2"},
    {"Untagged": 1, "Deleted": "i3"},
    {"deleted": "i4"},
]


def generate_edge_case_fleet(seed=7):
    return _FleetGenerator(seed).tables()


class _FleetGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.request_ids = count()
        self.rows = []

    def pick(self, *options):
        return self.random.choice(options)

    def some(self, pool, max_count):
        return self.random.choices(pool, k=self.random.randint(0, max_count))

    def rarely(self, rare_values, default, probability=0.1):
        return (
            self.pick(*rare_values) if self.random.random() < probability else default
        )

    def moment(self):
        """Return a random timestamp near midnight, with frequent ties and an occasional shift to another day."""
        seconds = self.random.randrange(120) * 60 + self.pick(
            0, 0, 0, 0.0004, 0.001, 59.999999
        )
        return timestamp_at(
            seconds + self.rarely([-3 * 86400, 86400, 6 * 86400], 0, 0.15)
        )

    def time_text(self):
        ts = self.moment()
        timestamp_strings = (
            f"{ts:%Y-%m-%dT%H:%M:%S.%f}999Z",
            f"{ts - timedelta(hours=4):%Y%m%dT%H%M%S.%f}-0400",
        )
        return self.rarely(
            ["0001-01-01T00:00:00Z", "2025-02-30T00:00:00.1Z", "soon"],
            self.pick(*timestamp_strings),
        )

    def image_name(self):
        return self.rarely(INVALID_IMAGES, self.pick(*IMAGES), 0.04)

    def container_key(self):
        container_id = self.pick(*CONTAINER_IDS)
        name = self.pick(*CONTAINER_NAMES)
        return self.pick(
            container_id, container_id, container_id[:12], name, f"/{name}", None
        )

    def port_map(self):
        def make_bindings():
            bindings = [
                {"HostIp": ip, "HostPort": self.pick("80", "080", "8080")}
                for ip in self.some(IPS, 3)
            ]
            return self.rarely([None, 5, [{"HostPort": "1"}]], bindings)

        return {
            port: make_bindings()
            for port in self.some(["80/tcp", "080/tcp", "53/udp", "70000/tcp"], 3)
        }

    def labels(self):
        return {
            key: self.pick("batch", "", "x=y")
            for key in self.some(["tier", "Tier", "org.example.team", "a"], 3)
        }

    def config(self):
        return {
            "Image": self.image_name(),
            "Entrypoint": self.pick(None, [], ["sh"]),
            "Cmd": self.pick(None, ["a", "b"], ["b", "a"]),
            "Env": self.some(["A=1", "A=2=3", "A", "=x", "a=1\n2", ""], 3),
            "ExposedPorts": self.port_map(),
            "Volumes": {
                path: self.pick({}, None)
                for path in self.some(["/b", "/a", "/🚢", "/\uffee"], 3)
            },
            "Labels": self.labels(),
            "User": self.pick(None, "", "me"),
            self.pick("Domainname", "DomainName"): self.pick(None, "", "d.example"),
            "Tty": self.pick(None, True, False),
        }

    def host_config(self):
        return {
            "PortBindings": self.port_map(),
            "Links": [
                self.pick("{}", "/{}:alias", "{}::").format(name)
                for name in self.some(CONTAINER_NAMES, self.pick(0, 1, 2))
            ],
            "VolumesFrom": [
                name + self.pick("", ":ro", ":rw")
                for name in self.some(CONTAINER_NAMES, self.pick(0, 1, 2))
            ],
            "Binds": self.rarely(
                [["/a:/b:rw"]],
                self.some(["/a:/b", "/a:/b:", "/a:/b:ro", ":/c"], 2),
                0.04,
            ),
            "Devices": self.some(
                [
                    {
                        "pathOnHost": "/dev/a",
                        "PathInContainer": "/dev/b",
                        "cgroupPermissions": "rw",
                    }
                ],
                self.pick(0, 2),
            ),
            "CapAdd": self.some(["NET_ADMIN", "net_admin"], self.pick(0, 2)),
            "CapDrop": self.some(["ALL"], 1),
            "NetworkMode": self.pick(None, "", "host", "bridge"),
            "Privileged": self.pick(None, False, True),
            "Memory": self.pick(None, 0, -1, 1 << 40),
            "CpuShares": self.pick(None, 512),
            "RestartPolicy": self.pick(
                None,
                {"Name": ""},
                {"Name": "always", "MaximumRetryCount": "x"},
                {"Name": "on-failure", "MaximumRetryCount": self.pick(0, 5)},
            ),
        }

    def inspection(self):
        node = {
            "ID": self.pick("n1", "n2"),
            "Name": self.pick("x", "y"),
            "Addr": "a",
            "IP": "i",
            "Memory": self.pick(0, 1 << 35),
            "Cpus": 4,
        }
        doc = inspection(
            self.pick(*CONTAINER_IDS),
            Name=self.pick("/", "/", "") + self.pick(*CONTAINER_NAMES),
            Created=self.pick(self.time_text(), "2025-03-04T10:00:00.1+05:30"),
            Image=self.pick(*CONTAINER_IDS),
            Config=self.config(),
            HostConfig=self.host_config(),
            Volumes={path: f"/host{path}" for path in self.some(["/a", "/b"], 2)},
            VolumesRW={
                path: self.pick(True, True, False)
                for path in self.some(["/a", "/b", "/c"], 4)
            },
            Node=self.pick(None, node | {"Labels": self.labels()}),
            state={
                "Running": self.pick(True, False),
                "Paused": self.rarely([True], False),
                "Restarting": self.rarely([True], False),
                "ExitCode": self.pick(0, 1),
                "StartedAt": self.pick(
                    "20250304T100001.5Z", "20250304T100001.5Z", self.time_text()
                ),
                "FinishedAt": self.time_text(),
            },
        )
        doc["NetworkSettings"]["Ports"] = self.port_map()
        return doc

    def listed_container(self):
        def make_port_entry():
            public_binding = {
                "PublicPort": self.pick(None, 80, 8080),
                "IP": self.pick(None, *IPS),
            }
            return {
                "PrivatePort": self.pick(80, 9),
                "Type": self.pick("tcp", "tcp", "udp", "TCP"),
                **public_binding,
            }

        status = self.pick("Up 1 hour", "Up 2 days (Paused)", "Exited (1)", "up")
        ports = [make_port_entry() for _ in range(self.pick(0, 2, 5))]
        return listed_container(
            self.pick(*CONTAINER_IDS),
            Image=self.image_name(),
            Status=status,
            Ports=ports,
            Labels=self.labels(),
            Names=self.some(CONTAINER_NAMES, 2),
        )

    def image(self):
        tags = [self.image_name() for _ in range(self.pick(0, 0, 0, 1, 3))]
        return image(
            self.pick(*CONTAINER_IDS),
            self.pick("", "gone", *CONTAINER_IDS),
            tags,
            Created=self.pick(1, 2),
            Size=self.pick(0, 7),
            Labels=self.labels(),
        )

    def call(self, host, op, body=None, **overrides):
        status = self.rarely(
            [{"http_status": code} for code in (304, 404, 500, 503)], {}, 0.15
        )
        body = self.rarely(MALFORMED_BODIES, body, 0.07)
        self.rows.append(
            make_capture(
                op,
                next(self.request_ids),
                body,
                host=host,
                ts=self.moment(),
                **{**status, **overrides},
            )
        )

    def response(self, host, op, bodies, **overrides):
        """Append a chunked response that may have gaps, large jumps in seq, or no end marker."""
        request_id = next(self.request_ids)
        seq = self.rarely([1], 0)
        ts = self.moment()
        common_fields = {
            **self.rarely(
                [{"http_status": 404}, {"http_status": 500}, {"chunked": False}],
                {"chunked": True},
            ),
            **overrides,
        }
        for chunk_no, body in enumerate(bodies, start=1):
            channel = (
                self.pick("stdout", "stderr", "stderr", "stderr", None)
                if op == "container_logs"
                else None
            )
            is_last = chunk_no == len(bodies) and self.rarely([False], True)
            self.rows.append(
                make_capture(
                    op,
                    request_id,
                    body,
                    host=host,
                    seq=seq,
                    ts=ts,
                    is_last=is_last,
                    channel=channel,
                    **common_fields,
                )
            )
            seq += self.rarely([2, 70_000], 1, 0.06)
            ts += timedelta(seconds=self.pick(0, 0.0005, 1, 60, 300, 300.000001, -2))

    def host(self, host):
        def pick_run_id():
            return self.pick(None, *(f"run{n}" for n in range(9)))

        for _ in range(3):
            self.call(
                host,
                "container_list",
                [self.rarely([None, {}], self.listed_container()) for _ in range(16)],
            )
            self.call(
                host,
                "image_list",
                [self.rarely([4, {"Id": "x"}], self.image()) for _ in range(18)],
            )
            self.call(host, "image_get", self.image())
            self.call(
                host, "image_remove", self.some(REMOVAL_MESSAGES, 3), target="app"
            )
            self.response(
                host,
                "image_remove",
                ["", *self.some(REMOVAL_MESSAGES, 3)],
                target="app",
            )
        for _ in range(45):
            self.call(
                host,
                "container_inspect",
                self.inspection(),
                target=self.container_key(),
            )
            self.call(host, "ping", "OK", http_status=self.pick(200, 200, 500, 404))
            self.call(
                host,
                self.pick(
                    "container_stop",
                    "container_restart",
                    "container_remove",
                    "image_tag",
                ),
                target=self.container_key(),
            )
        for _ in range(12):
            create_response = {
                "Id": self.pick(*CONTAINER_IDS[:3]),
                "Warnings": self.pick(None, ["w", "w"]),
            }
            self.call(
                host,
                "container_create",
                create_response,
                target=self.image_name(),
                run_id=pick_run_id(),
            )
            self.call(
                host,
                "container_start",
                target=self.pick(None, *CONTAINER_IDS[:3]),
                run_id=pick_run_id(),
            )
            chunks = [
                self.rarely(TRANSFER_FAULTS, self.pick(*TRANSFER_CHUNKS), 0.08)
                for _ in range(self.pick(1, 4, 9))
            ]
            self.response(
                host,
                self.pick("image_pull", "image_pull", "image_push"),
                chunks,
                target=self.rarely([None], self.image_name()),
                run_id=pick_run_id(),
            )
            self.response(
                host,
                "container_logs",
                self.random.choices(LOG_TEXTS, k=self.pick(2, 12, 40)),
                target=self.container_key(),
            )
        for _ in range(5):
            self.response(
                host,
                "image_build",
                [
                    self.rarely(BUILD_FAULTS, self.pick(*BUILD_CHUNKS))
                    for _ in range(10)
                ],
                target="app",
            )

    def edge_cases(self):
        """Append boundary cases that random sampling is unlikely to produce."""
        crash = inspection(
            "c" * 64,
            Name="/crashy",
            state={
                "Running": False,
                "ExitCode": 9,
                "FinishedAt": f"{timestamp_at(300):%Y%m%dT%H%M%S}.000Z",
            },
        )
        self.rows.append(make_capture("container_inspect", "crash", crash, host="edge"))
        for seq, seconds in enumerate([-0.000001, 0, 150, 300.000999, 300.001]):
            target = ["crashy", "/crashy", "c" * 12][seq % 3]
            self.rows.append(
                make_capture(
                    "container_logs",
                    "words",
                    f"{seq}",
                    host="edge",
                    seq=seq,
                    ts=timestamp_at(seconds),
                    target=target,
                    channel="stderr",
                )
            )
        for name, seconds in {
            "same": 0,
            "limit": 600,
            "late": 600.000001,
            "early": -0.000001,
        }.items():
            self.rows.append(
                make_capture(
                    "container_create",
                    f"create-{name}",
                    {"Id": name},
                    host="edge",
                    ts=timestamp_at(299),
                )
            )
            self.rows.append(
                make_capture(
                    "container_start",
                    f"start-{name}",
                    host="edge",
                    ts=timestamp_at(299 + seconds),
                    target=name,
                )
            )
        self.rows.append(
            make_capture(
                "container_list", "old", [listed_container("gone")], host="edge"
            )
        )
        self.rows.append(
            make_capture("container_list", "new", [], host="edge", ts=timestamp_at(1))
        )
        for host, tags in {
            "twin1": "abcd",
            "twin2": "abcd",
            "twin3": "abcd",
            "half": "ab",
            "near": "abcef",
            "far": "axyz",
        }.items():
            self.rows.append(
                make_capture(
                    "image_list",
                    "list",
                    [image(tag, tags=[tag]) for tag in tags],
                    host=host,
                )
            )
        superseded = [
            image("a", tags=["dropped"]),
            image("x", tags=["x", "y"]),
            image("a", tags=["a:latest", "y"]),
        ]
        self.rows.append(
            make_capture(
                "image_list", "earlier", superseded, host="far", ts=timestamp_at(-1)
            )
        )

    def staging_host(self):
        """Yield captures for containers that reuse one name and are repeatedly started by ID, short ID or name."""
        for i, container_id in enumerate(CONTAINER_IDS):
            doc = inspection(
                container_id,
                Name="/app",
                Created=f"{timestamp_at(i // 2 * 3000):%Y%m%dT%H%M%S}.0Z",
            )
            yield make_capture("container_inspect", f"inspect-{i}", doc, host="staging")
        seconds = -1000
        for i in range(300):
            seconds += self.pick(
                0, 20, 20, 60, 300, self.rarely([300.000001], 100, 0.5)
            )
            op = self.pick("container_start", "container_restart")
            status = self.rarely([500], 204)
            target = self.pick("app", "/app", "app", self.container_key())
            yield make_capture(
                op,
                i,
                host="staging",
                ts=timestamp_at(seconds),
                target=target,
                http_status=status,
            )

    def login_file(self):
        def make_auth_entry():
            credentials = self.pick(
                "me:not-a-real-password",
                ":not-a-real-password:2",
                "büro:not-a-real-password",
                "no colon",
            )
            return self.rarely(
                [5, {}, {"auth": 1}, {"auth": "%%%"}, {"auth": "/zo="}],
                {"auth": base64.b64encode(credentials.encode()).decode()},
                0.2,
            )

        urls = [
            "https://reg.example/v1/",
            "reg.example:5000",
            "http://REG.example:1",
            "localhost",
            "index.hub.example",
            "https://index.hub.example/v1/",
        ]
        return json.dumps({url: make_auth_entry() for url in self.some(urls, 8)})

    def context_files(self):
        paths = [
            "/a",
            "/a-b",
            "/d/.hidden",
            "/d/_x[1] %20",
            "/🚢",
            "/\uffee",
            "/" + "long/" * 40 + "n" * 120,
        ]
        for context in ["plain", "a/../b", "ünï 🚢", "unsafe1", "unsafe2", "unused"]:
            yield {"context": context, "path": "/d", "is_dir": True, "size": 4096}
            yield {
                "context": context,
                "path": "/empty",
                "is_dir": True,
                "size": 0,
                "mode": 0o700,
                "content": b"ignored",
            }
            for path in paths + {
                "unsafe1": ["/d/../x"],
                "unsafe2": ["relative", "/x//y", "/x/"],
            }.get(context, []):
                content = self.pick(
                    None, b"", self.random.randbytes(512), self.random.randbytes(700)
                )
                yield {
                    "context": context,
                    "path": path,
                    "is_dir": False,
                    "size": 1,
                    "mode": self.pick(None, 0o4755, 0),
                    "content": content,
                }

    def dump(self):
        row = self.pick(*self.rows)
        declared_charset, encoding = self.pick(
            (None, "utf-8"),
            ("utf-16", "utf-16-be"),
            ("US-ASCII", "utf-8"),
            ("odd", "utf-8"),
        )
        content = None if row["body"] is None else row["body"].encode(encoding)
        return {
            "op": row["op"],
            "ts": row["ts"],
            "charset": declared_charset,
            "content": content,
        }

    def tables(self):
        def with_duplicates(rows):
            return rows + self.random.choices(rows, k=len(rows) // 8)

        def generate_rows(id_column, num_rows, row_factory):
            return [
                {id_column: n, "host": self.pick("unseen", *HOSTS), **row_factory()}
                for n in range(num_rows)
            ]

        def pick_image_key():
            return self.pick(
                None,
                self.image_name(),
                self.image_name(),
                self.pick(*CONTAINER_IDS),
                self.pick(*CONTAINER_IDS)[:12],
            )

        for host in HOSTS:
            self.host(host)
        self.edge_cases()
        for row in self.rows:
            row["received_at"] = row["ts"] + timedelta(
                seconds=self.pick(-0.0005, 1, 3600, 3600.000001, 2 * 86400)
            )
        self.random.shuffle(self.rows)
        build_keys = {
            (row["host"], row["request_id"])
            for row in self.rows
            if row["op"] == "image_build"
        }
        build_keys |= {("edge", "crash"), ("unseen", "x")}
        contexts = [None, "unknown", "plain", "a/../b", "ünï 🚢", "unsafe1"]
        return {
            "captures": with_duplicates(self.rows),
            "container_specs": generate_rows(
                "spec_id",
                150,
                lambda: {
                    "rollout": self.pick("r1", "r2"),
                    "container_name": self.pick(None, "/db", *CONTAINER_NAMES),
                    "config": self.rarely(MALFORMED_BODIES, json.dumps(self.config())),
                    "host_config": self.rarely(
                        MALFORMED_BODIES, json.dumps(self.host_config())
                    ),
                },
            ),
            "login_files": [
                {"host": host, "login_json": self.login_file()} for host in HOSTS
            ]
            + [
                {"host": f"broken{n}", "login_json": text}
                for n, text in enumerate(MALFORMED_BODIES)
            ],
            "lookup_keys": generate_rows(
                "lookup_id",
                300,
                lambda: self.pick(
                    {"kind": "container", "lookup_key": self.container_key()},
                    {"kind": "image", "lookup_key": pick_image_key()},
                ),
            ),
            "retag_requests": generate_rows(
                "retag_id",
                300,
                lambda: {
                    "source_ref": pick_image_key(),
                    "target_ref": pick_image_key(),
                    "forced": self.pick(None, True, False),
                },
            ),
            "image_refs": generate_rows(
                "ref_id",
                200,
                lambda: {"image_ref": self.pick(None, *IMAGES, *INVALID_IMAGES)},
            ),
            "context_files": with_duplicates(list(self.context_files())),
            "build_requests": with_duplicates(
                [
                    {
                        "host": host,
                        "request_id": request_id,
                        "sent_at": timestamp_at(0),
                        "context": self.pick(*contexts),
                        "image_ref": pick_image_key(),
                        "use_cache": self.pick(None, False),
                    }
                    for host, request_id in sorted(build_keys)
                ]
            ),
            "response_dumps": generate_rows("dump_id", 200, self.dump),
            "removal_requests": generate_rows(
                "removal_id",
                300,
                lambda: {
                    name: self.pick(None, True, False)
                    for name in ("forced", "prune", "remove_volumes")
                }
                | self.pick(
                    {"kind": "container", "removal_key": self.container_key()},
                    {"kind": "image", "removal_key": pick_image_key()},
                ),
            ),
            "staging_captures": with_duplicates(list(self.staging_host())),
        }
