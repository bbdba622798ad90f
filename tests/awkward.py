"""Small synthetic edge-case tables with ties, boundary values and malformed records."""

import random
from datetime import timedelta

from tests.support import ACCEPT, DROP, at, log_line, packet

VALID_SOURCES = [
    *(f"192.0.2.{n}" for n in range(12)),
    *"192.000.002.001 0.0.0.0 255.255.255.255 10.1.2.3 172.31.0.1 172.32.0.1 198.51.100.5".split(),
]
SOURCES = [
    *VALID_SOURCES,
    "192.0.2.256",
    "192.0.2",
    "192.0.2.1 ",
    "192.0.2.1\n",
    "",
    "١.2.3.4",
]
POLICIES = [
    DROP,
    DROP,
    ACCEPT,
    "LAN-3-R",
    "lan-3-r",
    "WAN_IN-10-A ",
    "TUNNEL",
    "",
    None,
]
PROTOCOLS = ["TCP", "TCP", "TCP ", "tcp", "UDP", "ICMP", "47 ", " ", None]
PORTS = [0, 22, 22, 23, 24, 80, 443, 65535, 2**31 - 1, None]
HOSTNAMES = [
    None,
    "",
    " ",
    ".",
    "..",
    "gw",
    "a.test",
    "A.Test. ",
    "BÜRO.b.test",
    "x" * 130,
]
CODES = [
    "US",
    "us",
    "Us",
    "CI",
    "NA",
    "ZZ",
    "zz",
    "EM",
    "NU",
    "U2",
    " US",
    "ü1",
    "",
    None,
]
ERRORS = [None] * 6 + [
    "",
    "HTTP 429 at http://r.example/x",
    "http://r.example",
    "No https ",
    "n/a",
]
LABELS = [
    None,
    None,
    "",
    "unknown",
    "Unknown",
    "us",
    "ZZ",
    "EM",
    "HTTP 500",
    "bad http",
    "Namibia",
]
COUNTRY_CODES = [
    ("US", "United States"),
    ("U2", "United States"),
    ("CI", "Côte d'Ivoire"),
    ("NA", "Namibia"),
    ("EM", ""),
    ("NU", None),
]
CIDRS = [
    *"128.0.0.0/1 192.0.0.0/08 192.0.9.9/16 192.0.2.0/29 192.0.2.0/29 192.0.2.4/31".split(),
    *"192.0.2.9/32 255.255.255.255/32 10.0.0.0/33 10.0.0.0 10.0.0.0/ 10.0.0.0/008 ::/0".split(),
    " 10.0.0.0/8",
    None,
]
# Gaps between events, in microseconds, at and around the time window boundaries.
TIME_DELTAS_MICROS = [0, 0, 1] + [
    m * 60_000_000 + d for m in (5, 10, 30, 60) for d in (-1, 0, 0, 1)
]
CORRUPTION_FRAGMENTS = [
    *",  \t[]()=:.0",
    "DF",
    " DF ",
    "SRC=",
    "DPT=",
    "[SRC=",
    "PROTO=",
    "ü",
    '"',
    "9" * 11,
]


def _generate_random_packets(rng):
    for source in SOURCES:
        ts = at(days=-rng.randrange(45))
        for _ in range(25):
            ts += timedelta(
                microseconds=rng.choice(TIME_DELTAS_MICROS),
                days=rng.choice([0] * 6 + [1, 1, 2]),
            )
            row = packet(
                source,
                ts,
                policy=rng.choice(POLICIES),
                protocol=rng.choice(PROTOCOLS),
                dpt=rng.choice(PORTS),
                hostname=rng.choice(HOSTNAMES),
                do_not_fragment=rng.random() < 0.5,
                period=rng.choice(["a", "B", "c"]),
            )
            yield from [row] * rng.choice([1, 1, 1, 3])


def _generate_patterned_packets(rng):
    for n, offset_micros in enumerate([0, 1]):
        for step in range(22):
            delay = timedelta(microseconds=offset_micros * (step > 10))
            yield packet(
                f"203.0.113.{n}", at(minutes=10 * step) + delay, dpt=1000 + step
            )
            yield packet(
                f"203.0.113.1{n}",
                at(seconds=30 * step, microseconds=-offset_micros * step),
            )
        for step in range(20):
            ts = at(minutes=2 + 5 * (step // 19), microseconds=-offset_micros * step)
            yield packet(f"203.0.113.2{n}", ts)
    for n in range(40, 60):
        ts = at(hours=2)
        for _ in range(rng.randrange(10, 18)):
            ts += timedelta(
                seconds=rng.choice([30] * 10 + [27, 33, 26.999999, 33.000001, 1, 0])
            )
            hostname = f"h{n // 2 + rng.randrange(2)}.test"
            yield packet(f"203.0.113.{n}", ts, dpt=53, hostname=hostname)


def _corrupt_line(rng, line):
    start = rng.randrange(len(line))
    end = start + rng.choice([0, 0, 1, 2, 5, 500])
    return line[:start] + rng.choice(["", *CORRUPTION_FRAGMENTS]) + line[end:]


def _generate_export_lines(rng, packets):
    for row in rng.sample(packets, 500):
        fields = {name: row[name] for name in ("dpt", "hostname", "do_not_fragment")}
        fields |= {name: row[name] or "" for name in ("policy", "protocol")}
        line = log_line(row["source"].strip(), row["event_ts"], **fields)
        corrupted_lines = [_corrupt_line(rng, line) for _ in range(4)]
        variants = [line, line, line.lower(), line.upper(), *corrupted_lines]
        yield from rng.choices(variants, k=4)
    yield from ["", " ", ",", ",,", "Received,Origin,Text"]


def tables(seed=1):
    rng = random.Random(seed)
    packets = [*_generate_random_packets(rng), *_generate_patterned_packets(rng)]
    ids = rng.sample(range(2**40, 2**40 + 10 * len(packets)), len(packets))
    file_names = ["Mar07-Mar13.csv", "Mar07-Mar13.gw1.csv", "mar14.csv"]
    lines = [
        (rng.choice(file_names), 7_000 * n, line)
        for n, line in enumerate(_generate_export_lines(rng, packets))
    ]
    queried_sources = [*SOURCES, "198.51.100.99"]
    responses = [
        (
            n,
            rng.choice(queried_sources),
            at(minutes=25 * rng.randrange(9)),
            *map(rng.choice, (CODES, ERRORS)),
        )
        for n in range(200)
    ]
    lookup_sources = [
        *rng.sample(SOURCES, 20),
        *(f"198.51.100.{n}" for n in range(10, 40)),
    ]
    return {
        "activity": [{"id": row_id, **row} for row_id, row in zip(ids, packets)],
        "export_lines": [*lines, ("Junk.csv", 1, "nothing but a reject")],
        "source_lookup": [(source, rng.choice(LABELS)) for source in lookup_sources],
        "registry_responses": responses + rng.sample(responses, 30),
        "allocations": [
            (n, cidr, rng.choice([None, 2**32 + n % 3]), rng.choice(CODES))
            for n, cidr in enumerate(CIDRS)
        ],
        "country_codes": COUNTRY_CODES,
        "source_verdicts": [
            (source, rng.choice(["stray", "scanner", None]), rng.random() < 0.25)
            for source in lookup_sources
        ],
    }
