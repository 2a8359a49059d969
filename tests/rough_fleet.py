"""Generate a small random fleet dataset with a high proportion of edge cases.

It includes tied timestamps, duplicate and late-arriving rows, boundary values, skew towards one
host, and names with characters that are problematic for files and parsers. All data is synthetic.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from floodgauge.schemas import TABLES
from tests.builders import make_arrow_table, at

EDGE_CASE_HOSTS = ["NS1.A", "ns1.a ", "", "007", 'é/x,"y"']
HOSTS = ["ns1.a"] * 6 + ["ns2.a", "ns2.a", "ns1.b", "ns2.b", *EDGE_CASE_HOSTS]
CONTAINERS = ["dns-slot1"] * 4 + [
    "my-dns-server",
    ' dns-s,"ø"\r\nx\\ ',
    "DNS-SLOT1",
    "dnsb",
    "",
]
TASK_NAMES = [
    "load-u5",
    "load-u50",
    "flood-1",
    "flood-2",
    "dns-slot2",
    "refund",
    "x.y",
    "",
    None,
]
KILL_NAMES = [*TASK_NAMES, "load", "flood", "flood-", "x_", "Load", "l%"]
ZONES = ["a.test.", "A.test", "sub.a.test.", "b.test.", "0.10.in-addr.arpa."]
NAMES = [
    f"{n}.{zone}" for n in ("w", "W", "x", "y", "Ü", "q.r") for zone in ZONES[:4]
] + ZONES
RUNS = [("r1", "a")] * 4 + [
    ("r1", "b"),
    ("r 2/é", "a"),
    ("007", "b"),
    ("", "a"),
    ("r5", "c"),
]
MIDNIGHT = 86_400


def write_edge_case_fleet(output_dir: Path, seed: int) -> None:
    """Generate every fleet table and write it to ``output_dir`` as Parquet."""
    generator = _EdgeCaseFleetGenerator(seed)
    for name, schema in TABLES.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


class _EdgeCaseFleetGenerator(random.Random):
    def maybe(self, value, null_probability=0.05):
        return None if self.random() < null_probability else value

    def moment(self, step=2.5):
        second = MIDNIGHT - 600 + step * self.randrange(int(1200 / step))
        return at(second + self.choice([0, 0, 0, 0.000001, 0.4]))

    def feed(self, count, make_values):
        timestamps = sorted(self.moment() for _ in range(count))
        delays = [self.choice([0] * 12 + [3, 10, 200]) for _ in timestamps]
        arrival_order = sorted(range(count), key=lambda index: index + delays[index])
        rows = [
            (2**33 + 3 * n, timestamps[i], *make_values(i / count))
            for n, i in enumerate(arrival_order)
        ]
        return rows + self.choices(rows, k=count // 15)

    def network_samples(self):
        levels = [0, 5000, 9999, 10000, 16999, 17000, 25000, 30000, 30001, 45000, 90000]

        def make_values(progress):
            level = levels[
                (int(progress * 25) * 4 + self.choice([0, 0, 1, -1])) % len(levels)
            ]
            inbound = self.choice([level] * 20 + [-level, 2**32 + 5, 2**53 + 1])
            outbound = self.choice(
                [0, level, level, level * 5 // 3, 3 * level, 3 * level, -7]
            )
            tags = self.choice(HOSTS), self.choice(["eth1"] * 8 + ["eth0", "ETH1", ""])
            return [self.maybe(value) for value in (*tags, inbound, outbound)]

        self.samples = self.feed(1500, make_values)
        return self.samples

    def container_stats(self):
        def make_values(progress):
            cpu = self.choice(
                [199_999, 200_000, -1] if progress % 0.2 < 0.1 else [400_001, 2**40]
            )
            row = (
                self.choice(HOSTS),
                self.choice(CONTAINERS),
                cpu,
                self.randrange(2**34),
            )
            return [self.maybe(value) for value in row]

        return self.feed(500, make_values)

    def series_payloads(self):
        def make_series():
            names = ["sequence_number", "time", "hostname", "interface_name"]
            names += ["network_in_bytes", "network_out_bytes"]
            columns = self.sample([*names, "note", "time"], self.choice([8, 8, 8, 7]))
            points = []
            for seq, ts, *values in self.choices(
                self.samples[:40], k=self.randrange(6)
            ):
                row = dict(zip(names, [seq, int(ts.timestamp() * 1000), *values]))
                row["note"] = self.choice(
                    [None, "", " a,b ", 'q"', "två\nrader", True, 0.25]
                )
                row[names[4]] = self.choice(
                    [row[names[4]]] * 3 + ["41", "n/a", 1.5, 2**63]
                )
                points.append(
                    [row[name] for name in columns][: self.choice([9] * 9 + [3])]
                )
            name = self.choice(["network"] * 4 + ["stats"])
            return {"name": name, "columns": columns, "points": points}

        documents = [[make_series() for _ in range(n % 3)] for n in range(24)]
        payloads = [
            json.dumps(document, indent=self.maybe(1, 0.5)) for document in documents
        ]
        payloads += [
            json.dumps(make_series()),
            payloads[1][:-4],
            payloads[2] + " x",
            "store busy",
            " ",
            None,
        ]
        names = ["net", "a/b é"]
        return [
            (n, self.moment(300), self.choice(names), payload)
            for n, payload in enumerate(payloads)
        ]

    def label_log(self):
        return [
            (seq, ts, run, host, users, self.randrange(2))
            for seq in range(90)
            for ts, run, users in [
                (self.moment(10), f"r{seq % 4}", self.randrange(0, 400, 50))
            ]
            for host in self.sample(["ns1.a", "ns2.a", "ns1.b"], self.choice([1, 2]))
        ]

    def task_events(self):
        def make_event(seq):
            op = self.choice(["start"] * 6 + ["kill"] * 4 + ["KILL"])
            run, cluster = self.choice(RUNS)
            task = self.choice(TASK_NAMES if op == "start" else KILL_NAMES)
            return seq, self.moment(20), run, cluster, op, task

        return [make_event(seq) for seq in range(260)]

    def tasks(self):
        rows = [
            {"task": "load-u5", "users": 5, "mem": "10", "nodetype": "traffic"},
            {
                "task": "load-u50",
                "users": 50,
                "mem": "0030",
                "nodename": "src",
                "nodetype": "lab",
            },
            {
                "task": "flood-1",
                "attack_node": "ns1",
                "mem": "1g",
                "nodetype": "traffic",
            },
            {
                "task": "flood-2",
                "attack_node": "ns2",
                "mem": "7\n",
                "nodetype": "traffic",
            },
            {
                "task": "dns-slot2",
                "mem": "320",
                "nodename": "ns2",
                "arguments": ["-a", "b"],
            },
            {"task": "refund", "users": -3, "mem": "5"},
        ]
        return [{"dockerimage": "image", **row} for row in rows]

    def policies(self):
        return [
            ("standard",),
            ("same",),
            ("overlap", None, 5000),
            ("hair-trigger", None, None, 0, 0.5, 0),
            ("high-floor", 19000, 24000, 36000),
            ("frozen", None, None, None, None, 5),
        ]

    def cluster_nodes(self):
        return [
            ("ns1.a", "a", "ns1", "lab", 512, 2, "overlap"),
            ("ns2.a", "a", "ns2", "lab", None, 2, "unheard-of"),
            ("src.a", "a", "src", "traffic", None, 2, None),
            ("ns1.b", "b", "ns1", "lab", 64, 2, "hair-trigger"),
            ("007", "z", "ns1", "lab", 64, 2, "standard"),
        ]

    def dns_requests(self):
        invalid_latencies = [float("nan"), float("inf"), float("-inf"), -1.0]
        query_names = [
            *NAMES,
            "",
            ".",
            "xa.test.",
            " w.a.test.",
            *(f"c{n}.b.test" for n in range(12)),
        ]

        def make_values(progress):
            client = self.choice([1, 1, 1, 2, 3, 10 + int(progress * 30)])
            qtype = self.choice(["A", "a", "CNAME", "MX", "TXT"])
            latency = self.choice(
                [round(self.expovariate(0.3), 1)] * 30 + invalid_latencies
            )
            row = client, self.choice(HOSTS), self.choice(query_names), qtype, latency
            return [self.maybe(value) for value in row]

        return self.feed(900, make_values)

    def canary_requests(self):
        return [(1, at(MIDNIGHT), "r1", "ns1.a", 2.5)]

    def health_probes(self):
        def make_values(_):
            return self.maybe(self.choice(HOSTS)), self.maybe(self.random() < 0.6)

        return self.feed(500, make_values)

    def zone_records(self):
        def make_record():
            rtype = self.choice(
                ["A", "A", "a", "AAAA", "CNAME", "cname", "MX", "NS", "SOA", "PTR"]
            )
            owner, rdata = self.choice(NAMES), self.choice(
                [*NAMES, "gone.a.test", "far.away."]
            )
            if rtype.upper() in ("A", "AAAA"):
                rdata = self.choice(
                    [f"10.0.0.{self.randrange(30)}"] * 6 + ["FE80::1", "", owner]
                )
            if rtype == "PTR":
                owner = f"{self.randrange(30)}.0.0.10.IN-ADDR.arpa"
            zone = self.choice([z for z in ZONES if owner.endswith(z)] * 9 + ZONES)
            return zone, owner, self.maybe(60), rtype, self.maybe(10, 0.8), rdata

        rows = [make_record() for _ in range(70)]
        aliases = [(f"c{n}", f"c{n + 1}") for n in range(11)] + [
            ("me", "me"),
            ("to", "me"),
        ]
        cname_rows = [
            ("b.test.", f"{a}.b.test.", 1, "CNAME", None, f"{b}.b.test.")
            for a, b in aliases
        ]
        return rows + rows[:5] + cname_rows

    def lab_files(self):
        label_lines = ["17,5,0", " 18 , 0 , 1 , 00 ", ""]
        label_lines += ["1,2,2", "1,2", "a,b,c", "1,-2,0", "1,2,0,"]
        query_lines = [
            f"{name}\t{qtype}" for name in NAMES[:9] for qtype in ("A", " cname ")
        ]
        query_lines += ["c1.b.test\tA", '"q\tA', " \t ", "x A", "x\tA\tB", " \tA", ""]

        def sample_lines(choices):
            return self.choice(["\n", "\r\n"]).join(
                self.choices(choices, k=self.randrange(14))
            )

        def make_descriptor():
            fields = {
                "id": self.choice(["load-u5", "dns-slot2", "new", "New", "", 5]),
                "dockerimage": self.choice(["other"] * 5 + ["", None, True]),
                "mem": self.choice(["12", 12, "12", 1.0, "-5", "1234567890"]),
                "arguments": self.maybe(["z", "a, b"], 0.5),
                "volumes": self.maybe([{"host_path": "/h"}, {}], 0.5),
                "notmetered": self.maybe(True, 0.5),
                "unknown": {"id": "inner"},
            }
            return json.dumps(fields, indent=1) + self.choice(
                [""] * 8 + ["\r\n", "}", "{}"]
            )

        files = [("label_log", sample_lines(label_lines)) for _ in range(8)]
        files += [("query_list", sample_lines(query_lines)) for _ in range(8)]
        files += [("descriptor", make_descriptor()) for _ in range(40)]
        return [
            (
                n,
                kind,
                self.choice(["25-log-1", "plain"]),
                None,
                self.moment(300),
                self.maybe(body),
            )
            for n, (kind, body) in enumerate(files)
        ]
