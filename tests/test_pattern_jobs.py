"""Pages, regular callers and networks against plain Python and DuckDB."""

from __future__ import annotations

import ipaddress
import math
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, duck
from tracehound.operators import levels, networks, templates
from tracehound.plans import patterns, weblog


def merged_paths(paths: set[str], most: int) -> dict[str, str]:
    """Each path's template, one group after another."""
    found, groups = {}, defaultdict(list)
    for path in paths:
        parts = tuple(path.split("/"))
        groups[len(parts), ()].append(parts)
    while groups:
        (size, made), group = groups.popitem()
        if len(made) == size:
            found |= {"/".join(p): "/".join(made) for p in group}
            continue
        varies = len({p[len(made)] for p in group}) > most
        for p in group:
            groups[size, (*made, "*" if varies else p[len(made)])].append(p)
    return found


def test_templates(spark):
    # Made-up paths: five orders merge, four users don't, and a literal star stays.
    urls = [f"/orders/{i}/items" for i in range(5)] + [f"/users/{i}?q={i}" for i in range(4)] + ["", "/", "//", "/*", "a/b/c/d", "/x?y?z"]
    urls += [f"/s{i}/{j}/end" for i in range(5) for j in range(i + 1)]
    rows = [(u, 200 + 300 * (i % 2)) for i, u in enumerate(urls * 2)]
    got = {r.path: r.template for r in templates.path_templates(spark.createDataFrame(rows, "url string, status int"), 4).collect()}
    assert got == merged_paths({u.split("?")[0] for u in urls}, 4)
    assert got["/orders/3/items"] in ("/orders/*/items", "/*/*/items")
    assert templates.url_templates(spark.createDataFrame([], "url string, status int")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_url_templates(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    reqs = [(r.url.split("?")[0], r.status >= 400) for r in weblog.parse_log_time(spark, tables).collect()]
    template = merged_paths({p for p, _ in reqs}, 50)
    paths, asked = Counter(template.values()), Counter(template[p] for p, _ in reqs)
    failed = Counter(template[p] for p, bad in reqs if bad)
    got = {tuple(r) for r in patterns.url_templates(spark, tables).collect()}
    assert got == {(t, n, asked[t], failed[t]) for t, n in paths.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_regular_callers(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(patterns.regular_callers(spark, tables), duck(tables), patterns.REGULAR_CALLERS_SQL)


def heavy(counts: Counter) -> set:
    """Reported networks, judged one level after another."""
    known = {}
    for text, n in counts.items():
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            continue
        known[address] = known.get(address, 0) + n
    total, left, found = sum(known.values()), dict(known), set()
    for v4, v6 in ((32, 128), (24, 64), (16, 48), (8, 32)):
        inside = defaultdict(list)
        for a in known:
            inside[ipaddress.ip_network((a, v4 if a.version == 4 else v6), strict=False)].append(a)
        for network, members in inside.items():
            own = sum(left[a] for a in members)
            if own > 0.01 * total:
                found.add((network.exploded, sum(known[a] for a in members), own))
                left |= dict.fromkeys(members, 0)
    return found


def test_networks(spark):
    # Made-up senders: one busy address, a busy street of quiet ones, IPv6 in several notations.
    sent = Counter({"10.0.0.1": 500, "10.0.0.2": 3, "2001:DB8::1": 40, "2001:db8:0:0::1": 40, "2001:db8:0:1::9": 30, "::ffff:10.0.0.1": 2,
                    "host": 99, "01.2.3.4": 50, "1.2.3": 7, "1.2.3.256": 7})
    sent |= Counter({f"172.16.{i}.{j}": 1 for i in range(12) for j in range(9)})
    rows = [(ip, 500) for ip, n in sent.items() for _ in range(n)] + [("10.9.9.9", 200)] * 100 + [(None, 404)]
    got = networks.heavy_networks(spark.createDataFrame(rows, "ip string, status int")).collect()
    assert {tuple(r) for r in got} == heavy(sent) and len(got) == len(heavy(sent))
    assert networks.heavy_networks(spark.createDataFrame([], "ip string, status int")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_failing_networks(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    failing = Counter(r.ip for r in weblog.parse_log_time(spark, tables).where("status >= 400").collect())
    assert {tuple(r) for r in patterns.failing_networks(spark, tables).collect()} == heavy(failing)


def cheapest(counts: list[int]) -> float:
    """The lowest cost of cutting hourly counts into stretches, over all cuttings."""
    best = [-3 * math.log(len(counts))]
    for end in range(1, len(counts) + 1):
        best.append(min(best[start] + cost(counts[start:end]) for start in range(end)) + 3 * math.log(len(counts)))
    return best[-1]


def cost(stretch: list[int]) -> float:
    s = sum(stretch)
    return 2 * s * math.log(len(stretch) / s) if s else 0.0


def check_levels(got: list, counts: dict[int, int]) -> None:
    """Stretches cover every hour once, hold its requests and cost no more than any other cutting."""
    hours = [counts.get(h, 0) for h in range(min(counts), max(counts) + 1)]
    at, total = 0, 3 * math.log(len(hours)) * (len(got) - 1)
    for r in sorted(got, key=lambda r: r.level_start):
        part = hours[at:at + r.hours]
        assert (r.level_start.astimezone().timestamp() / 3600, r.requests) == (min(counts) + at, sum(part))
        assert math.isclose(r.per_hour, sum(part) / len(part))
        at, total = at + r.hours, total + cost(part)
    assert at == len(hours) and math.isclose(total, cheapest(hours), rel_tol=1e-9, abs_tol=1e-6)


def test_levels(spark):
    # Made-up hours: two levels, an outage, a flood, a lone request long before.
    rng = random.Random(2)
    counts = {h: rng.randrange(8, 13) for h in range(100, 140)} | {h: rng.randrange(40, 50) for h in range(150, 170)} | {170: 400, 20: 1}
    reqs = spark.createDataFrame([(h, n) for h, n in counts.items()], "hour long, n int").selectExpr(
        "timestamp_seconds(hour * 3600 + 59) AS ts", "explode(sequence(1, n))")
    got = levels.level_changes(reqs).collect()
    check_levels(got, counts)
    assert len(got) >= 5
    assert levels.level_changes(reqs.where("hour < 0")).count() == 0
    even = spark.range(48).selectExpr("timestamp_seconds(id * 3600) AS ts")
    assert [r.hours for r in levels.level_changes(even).collect()] == [48]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_traffic_levels(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    hours = Counter(r.h for r in weblog.parse_log_time(spark, tables).selectExpr("unix_seconds(ts) div 3600 AS h").collect())
    got = patterns.traffic_level_changes(spark, tables).collect()
    if max(hours) - min(hours) < 1500:  # comparing all cuttings takes the cube of the hours
        check_levels(got, hours)
    assert sum(r.requests for r in got) == sum(hours.values()) and sum(r.hours for r in got) == max(hours) - min(hours) + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_attack_sequences(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    reqs = weblog.parse_log_time(spark, tables).selectExpr("ip", "unix_micros(ts) AS at", "line_id", "url", "status").collect()
    template = merged_paths({r.url.split("?")[0] for r in reqs}, 50)
    sessions, last = [], None
    for r in sorted(reqs, key=lambda r: (r.ip, r.at, r.line_id)):
        if last is None or r.ip != last.ip or r.at // 10**6 - last.at // 10**6 > 1800:
            sessions.append([])
        sessions[-1].append(r)
        last = r
    attacking, other = Counter(), Counter()
    for s in sessions:
        bad, pages = sum(r.status >= 400 for r in s), [template[r.url.split("?")[0]] for r in s]
        (attacking if bad >= 10 and 2 * bad >= len(s) else other).update(set(zip(pages, pages[1:], pages[2:])))
    got = {tuple(r) for r in patterns.attack_url_sequences(spark, tables).collect()}
    assert got == {(*steps, n, other[steps]) for steps, n in attacking.items()}
