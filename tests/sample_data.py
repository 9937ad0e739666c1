"""Small test tables covering edge cases. All actors, URLs, events and corrupt archives are synthetic."""

import hashlib
import io
import itertools
import random
import zipfile
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pairsignal.designs import CURRENT_SPEC, LEGACY_SPEC
from pairsignal.sources.events import EVENT_COLUMNS

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "news_events": {
        "event_id": pa.int64(),
        "published_at": UTC_TIMESTAMP,
        **dict.fromkeys((*EVENT_COLUMNS, "source_url"), pa.string()),
    },
    "watched_actors": {"actor": pa.string()},
    "feed_manifest": {"line_no": pa.int64(), "line": pa.string()},
    "feed_archives": {
        "url": pa.string(),
        "fetched_at": UTC_TIMESTAMP,
        "http_status": pa.int32(),
        "content": pa.binary(),
    },
    "model_bundles": {
        "model_name": pa.string(),
        "base_margin": pa.float64(),
        "feature_names": pa.list_(pa.string()),
    },
    "model_nodes": {
        "model_name": pa.string(),
        **dict.fromkeys(("node_id", "left_id", "right_id", "cover"), pa.int64()),
        **dict.fromkeys(("tree_no", "node_depth", "feature_no"), pa.int32()),
        **dict.fromkeys(("threshold", "leaf_value"), pa.float64()),
    },
    "model_pair_stats": {
        "pair_id": pa.string(),
        "model_name": pa.string(),
        "pair_days": pa.int64(),
        "pair_rate": pa.float64(),
    },
}

HOST = "http://feed.example/v2"

# Actor codes covering a hyphen, a comma and a quote, lowercase, and two that sort differently in UTF-16 and by code point.
ACTORS = ("AAA", "B-B", "CCC", 'D,"D', "aaa", "Ａ", "𝐀", "EEE")

EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "NaN",
        "inf",
        "many",
        "1,5",
        "−2.5",
        "1d",
        "0x1p2",
        "\t3",
        "1e400",
        "--",
        ".",
        "1e",
        "1 2",
    ),
    *(" 3 ", "+3.9", "-3.9", ".5", "4.", "1e1", "-4.5E-1", "0", "3000000000"),
)
EDGE_CASE_DATES = (
    None,
    "",
    "nan",
    "20240230",
    "20241301",
    "00000101",
    "2024-03-05",
    " 20240320",
    "20240412.0",
    "20140115",
)


def arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in the dataset as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_utc_timestamp(day: date, hours: float = 12) -> datetime:
    return datetime.combine(day, time(), timezone.utc) + timedelta(hours=hours)


def make_event(
    event_id: int, day: date, actor1="AAA", actor2="CCC", **overrides
) -> dict:
    defaults = {
        "event_class": "4",
        "impact": "-5",
        "mentions": "2",
        "tone": "-6",
        "source_url": "https://news.example/1",
    }
    key_fields = {
        "event_id": event_id,
        "published_at": make_utc_timestamp(day),
        "event_date": f"{day:%Y%m%d}",
    }
    return {**key_fields, "actor1": actor1, "actor2": actor2, **defaults, **overrides}


def make_edge_case_events() -> list[dict]:
    """Generate four months of skewed events: one pair has a third; others are sparse, spike, start late or end early."""
    rng, ids, rows = random.Random(7), itertools.count(1), []
    for pair_index, pair in enumerate(itertools.combinations(ACTORS, 2)):
        spike_start = rng.randrange(110)
        for offset in range(
            60 * (pair_index % 5 == 3), 50 if pair_index % 7 == 6 else 121
        ):
            day, is_spike = (
                date(2024, 3, 1) + timedelta(offset),
                spike_start <= offset < spike_start + 9,
            )
            volume = (
                16 if pair_index == 0 else rng.choice((0, 0, 0, 1, 2)) + 7 * is_spike
            )
            for _ in range(0 if offset == 13 else volume):
                lag_days = rng.choice((0,) * 12 + (-1, 1, 2, 6, 7, 29, 30, 45))
                overrides = {
                    "published_at": make_utc_timestamp(
                        day + timedelta(lag_days), rng.randrange(96) / 4
                    ),
                    "event_class": str(
                        rng.choice((3, 4) if is_spike else (1, 2, 3, 4))
                    ),
                    "impact": f"{rng.uniform(-10, 10):.1f}",
                    "mentions": str(rng.randrange(1, 30)),
                    "tone": f"{rng.gauss(-8 if is_spike else -2, 2):.4f}",
                }
                if rng.random() < 0.15:
                    overrides[rng.choice(EVENT_COLUMNS[3:])] = rng.choice(
                        EDGE_CASE_NUMBERS
                    )
                rows.append(
                    make_event(next(ids), day, *rng.sample(pair, 2), **overrides)
                )
    base_date = date(2024, 4, 2)
    rows += [
        make_event(next(ids), base_date, event_date=raw_date)
        for raw_date in EDGE_CASE_DATES
    ]
    rows += [
        make_event(next(ids), base_date, actor2=code)
        for code in (None, "", "AAA", "CCC ", "ccc", "XXX", "XXX")
    ]
    rows += [
        make_event(next(ids), base_date, "YYY", "XXX", source_url=' a,"b"\\\nü '),
        make_event(-5, base_date, None, None),
    ]
    rows += [make_event(next(ids), date(2023, 12, day)) for day in (23, 24, 28, 31)]
    rows.append(make_event(next(ids), date(2024, 6, 27), "AAA", "NEW"))
    corrections = [
        {
            **row,
            "published_at": make_utc_timestamp(date(2024, 6, 25), 0.1),
            "tone": None,
        }
        for row in rows[::400]
    ]
    rows += [*rows[::50], *({**row, "event_date": "20240505"} for row in corrections)]
    rng.shuffle(rows)
    return rows


def make_watched_actor_rows() -> list[dict]:
    return [{"actor": code} for code in (*ACTORS, "AAA", "NEW", "SILENT")]


def archive_line(row: dict, width: int = 61) -> str:
    fields = dict(
        zip(
            (0, 1, 7, 17, 30, 31, 32, 34),
            (str(row["event_id"]), *map(row.get, EVENT_COLUMNS)),
        )
    )
    return "\t".join(
        (fields.get(position) or "").replace("\t", " ") for position in range(width)
    )


def make_zip(*members: str | bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive whose member names sort in reverse of their stored order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{9 - index}.CSV", member)
    return buffer.getvalue()


def make_edge_case_responses() -> list[tuple[str, int, int | None, bytes | None]]:
    """Return (expected status, expected line count, HTTP status, body) for each kind of response."""
    line = archive_line(make_event(1, date(2024, 3, 20)))
    return [
        ("ok", 2, 200, make_zip(f"{line}\r\n\r\n{line}")),
        ("ok", 3, 200, make_zip(f"\n\n{line}\n7\t20240320\n \n")),
        ("ok", 1, 200, make_zip(line, b"\xff")),
        (
            "ok",
            1,
            200,
            make_zip(
                archive_line(
                    make_event(1, date(2024, 3, 20), impact='a\rb"\x0b '), width=35
                )
            ),
        ),
        ("bad_text", 0, 200, make_zip("")),
        ("bad_text", 0, 200, make_zip("\n\r\n")),
        ("bad_text", 0, 200, make_zip("\t" * 33 + f"\n{line}")),
        ("bad_text", 0, 200, make_zip(f"{line}\n".encode() + b"\xe9")),
        ("bad_zip", 0, 200, None),
        ("bad_zip", 0, 200, b""),
        ("bad_zip", 0, 200, b"<html>busy</html>"),
        ("bad_zip", 0, 200, make_zip()),
        ("bad_zip", 0, 200, make_zip(line)[:-10]),
        (
            "bad_zip",
            0,
            200,
            make_zip(line, method=zipfile.ZIP_STORED).replace(b"AAA", b"AA\xff"),
        ),
        ("http_error", 0, 503, make_zip(line)),
        ("no_answer", 0, None, make_zip(line)),
    ]


def make_feed_tables(events: list[dict]) -> dict[str, list[dict]]:
    """Build the manifest and archive tables: the events split across weekly archives, followed by the edge cases."""
    start = make_utc_timestamp(date(2024, 3, 1), 0)
    bodies = [
        make_zip("\n".join(map(archive_line, events[week::17])) + "\n")
        for week in range(17)
    ]
    responses = [
        (start + timedelta(weeks=week), 200, body) for week, body in enumerate(bodies)
    ]
    responses += [
        (start + timedelta(30, minutes=45 * i), *response[2:])
        for i, response in enumerate(make_edge_case_responses())
    ]
    delays = itertools.cycle(
        (
            timedelta(minutes=5),
            timedelta(hours=1),
            timedelta(seconds=3600.5),
            timedelta(3),
        )
    )
    archives = [
        {
            "url": f"{HOST}/a/{timestamp:%Y%m%d%H%M%S}.export.CSV.zip",
            "fetched_at": timestamp + next(delays),
            "http_status": http_status,
            "content": body,
        }
        for timestamp, http_status, body in responses
    ]
    names = (
        "b/20240301000000",
        "a/20231231234500",
        "a/20249999000000",
        "a/latest",
        "a/20240702000000",
        "c/20240302",
    )
    archives += [
        {**archives[0], "url": f"{HOST}/{name}.export.CSV.zip"} for name in names
    ]
    lines = [
        f"{len(a['content'] or b'')} {hashlib.md5(a['content'] or b'').hexdigest()} {a['url']}"
        for a in archives
    ]
    size, digest, url = lines[1].split()
    lines += [
        "",
        url,
        f" {size}\t{digest.upper()}\x0b{url}  ",
        f"{size}1 {digest} {url}",
        f"{size} {'0' * 32} {url}",
        f"{'9' * 19} {digest} {url}",
        f"1 {digest} {url}.sig",
        f"1 {digest} {url.lower()}",
        f"1 {digest} {HOST}/a/20240305000000.mentions.CSV.zip",
        "export.CSV.zip 20240306000000",
        f"{HOST}/a/",
    ]
    archives.append(
        {**archives[0], "url": f"{HOST}/unlisted/20240303000000.export.CSV.zip"}
    )
    manifest = [
        {"line_no": 3 * index, "line": line} for index, line in enumerate(lines)
    ]
    return {"feed_manifest": manifest, "feed_archives": archives}


def random_tree_nodes(
    rng: random.Random,
    feature_ranges: dict[int, tuple],
    n_trees: int,
    depth: int,
    first_id: int = 1,
) -> list:
    """Generate nodes of random trees with split thresholds in each feature's range. The first tree is a single leaf."""
    ids, nodes = itertools.count(first_id), []

    def build_subtree(tree_no: int, node_depth: int) -> dict:
        node = {
            "node_id": next(ids),
            "tree_no": tree_no,
            "node_depth": node_depth,
            "threshold": 0.0,
            "leaf_value": 0.0,
        }
        if (
            tree_no == 1
            or node_depth == depth
            or (node_depth > 1 and rng.random() < 0.15)
        ):
            node |= {
                "feature_no": -1,
                "leaf_value": rng.randint(-600, 600) / 1024,
                "cover": rng.randint(1, 50),
            }
            node |= {"left_id": node["node_id"], "right_id": node["node_id"]}
        else:
            feature = rng.choice(list(feature_ranges))
            left = build_subtree(tree_no, node_depth + 1)
            right = build_subtree(tree_no, node_depth + 1)
            node |= {
                "feature_no": feature,
                "threshold": rng.uniform(*feature_ranges[feature]),
            }
            node |= {
                "left_id": left["node_id"],
                "right_id": right["node_id"],
                "cover": left["cover"] + right["cover"],
            }
        nodes.append(node)
        return node

    for tree_index in range(n_trees):
        build_subtree(1 + 2 * tree_index, 0)
    rng.shuffle(nodes)
    return nodes


def make_model_tables() -> dict[str, list[dict]]:
    """Build tables for two small models whose input lists are reordered and include names that are not features."""
    rng = random.Random(11)
    tables = {"model_bundles": [], "model_nodes": [], "model_pair_stats": []}
    threshold_bounds = {
        "events_7d": (0, 12),
        "tone_mean_7d": (-3, 0),
        "impact_delta": (-4, 4),
        "pair_rate": (0, 1),
    }
    threshold_bounds["future_volume"] = (-1, 3)
    for model_index, spec in enumerate((CURRENT_SPEC, LEGACY_SPEC)):
        feature_names, model_key = [
            "future_volume",
            *reversed(spec.model_features),
            "N_EVENTS",
        ], {"model_name": spec.name}
        feature_ranges = {
            feature_names.index(name): bounds
            for name, bounds in threshold_bounds.items()
        }
        tables["model_bundles"].append(
            {**model_key, "base_margin": -0.75, "feature_names": feature_names}
        )
        tables["model_nodes"] += [
            {**model_key, **node}
            for node in random_tree_nodes(rng, feature_ranges, 9, 3, 1000 * model_index)
        ]
        tables["model_pair_stats"] += [
            {
                **model_key,
                "pair_id": "-".join(sorted(pair)),
                "pair_days": 90,
                "pair_rate": rng.random(),
            }
            for pair in itertools.combinations((*ACTORS[:6], "GONE"), 2)
        ]
    return tables


def make_edge_case_tables() -> dict[str, list[dict]]:
    events = make_edge_case_events()
    return {
        "news_events": events,
        "watched_actors": make_watched_actor_rows(),
        **make_feed_tables(events),
        **make_model_tables(),
    }
